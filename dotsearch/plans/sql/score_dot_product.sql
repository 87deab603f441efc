WITH idx AS (SELECT CAST(post_id AS VARCHAR) AS id, CAST(vec AS DOUBLE[]) AS v, vec, meta_title, post_id, indexed_at FROM post_vectors WHERE model = 'minilm-l6-v2-384' AND vec IS NOT NULL AND len(vec) = 384 AND list_bool_and(list_transform(vec, lambda x: x IS NOT NULL AND isfinite(x)))), qs AS (SELECT query_id, top_k, CAST(qvec AS DOUBLE[]) AS qv FROM search_queries WHERE qvec IS NOT NULL AND len(qvec) = 384 AND list_bool_and(list_transform(qvec, lambda x: x IS NOT NULL AND isfinite(x)))),
pairs AS (SELECT DISTINCT query_id, post_id FROM relevance_judgments)
SELECT p.query_id, p.post_id, list_dot_product(idx.v, qs.qv) AS score
FROM pairs p LEFT JOIN qs ON qs.query_id = p.query_id LEFT JOIN idx ON idx.post_id = p.post_id
