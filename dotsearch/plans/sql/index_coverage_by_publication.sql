WITH idx AS (SELECT CAST(post_id AS VARCHAR) AS id, CAST(vec AS DOUBLE[]) AS v, vec, meta_title, post_id, indexed_at FROM post_vectors WHERE model = 'minilm-l6-v2-384' AND vec IS NOT NULL AND len(vec) = 384 AND list_bool_and(list_transform(vec, lambda x: x IS NOT NULL AND isfinite(x))))
SELECT a.publication_id, any_value(p.name) AS name, count(*) AS n_rows, count(DISTINCT a.post_id) AS n_posts,
       count(DISTINCT CASE WHEN i.post_id IS NOT NULL THEN a.post_id END) AS n_indexed
FROM articles a LEFT JOIN publications p ON p.publication_id = a.publication_id
LEFT JOIN (SELECT DISTINCT post_id FROM idx) i ON i.post_id = a.post_id
GROUP BY a.publication_id
