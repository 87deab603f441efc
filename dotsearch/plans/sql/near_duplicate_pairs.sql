WITH idx AS (SELECT CAST(post_id AS VARCHAR) AS id, CAST(vec AS DOUBLE[]) AS v, vec, meta_title, post_id, indexed_at FROM post_vectors WHERE model = 'minilm-l6-v2-384' AND vec IS NOT NULL AND len(vec) = 384 AND list_bool_and(list_transform(vec, lambda x: x IS NOT NULL AND isfinite(x))))
SELECT a.post_id AS post_id_a, b.post_id AS post_id_b, list_dot_product(a.v, b.v) AS score
FROM idx a, idx b WHERE a.post_id < b.post_id AND list_dot_product(a.v, b.v) >= 0.98
