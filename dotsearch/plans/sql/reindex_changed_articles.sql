WITH idx AS (SELECT CAST(post_id AS VARCHAR) AS id, CAST(vec AS DOUBLE[]) AS v, vec, meta_title, post_id, indexed_at FROM post_vectors WHERE model = 'minilm-l6-v2-384' AND vec IS NOT NULL AND len(vec) = 384 AND list_bool_and(list_transform(vec, lambda x: x IS NOT NULL AND isfinite(x)))),
changes AS (SELECT post_id, max(coalesce(updated_at, published_at)) AS last_change FROM articles GROUP BY post_id)
SELECT c.post_id, CASE WHEN i.post_id IS NULL THEN 'missing' ELSE 'stale' END AS reason
FROM changes c LEFT JOIN idx i ON i.post_id = c.post_id
WHERE i.post_id IS NULL OR c.last_change > i.indexed_at
