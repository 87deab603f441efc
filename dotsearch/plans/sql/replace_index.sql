SELECT CAST(post_id AS VARCHAR) AS id, vec AS "values", meta_title FROM post_vectors
WHERE model = 'minilm-l6-v2-384' AND vec IS NOT NULL AND len(vec) = 384 AND list_bool_and(list_transform(vec, lambda x: x IS NOT NULL AND isfinite(x)))
