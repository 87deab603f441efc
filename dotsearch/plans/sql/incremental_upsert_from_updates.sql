WITH base AS (SELECT CAST(post_id AS VARCHAR) AS id, vec AS "values", meta_title FROM post_vectors WHERE model = 'minilm-l6-v2-384' AND vec IS NOT NULL AND len(vec) = 384 AND list_bool_and(list_transform(vec, lambda x: x IS NOT NULL AND isfinite(x)))),
msgs AS (SELECT DISTINCT update_id, post_id, op, seq, vec, meta_title FROM vector_updates WHERE (op = 'delete' OR (op = 'upsert' AND vec IS NOT NULL AND len(vec) = 384 AND list_bool_and(list_transform(vec, lambda x: x IS NOT NULL AND isfinite(x)))))),
latest AS (SELECT CAST(post_id AS VARCHAR) AS id, arg_max_null(op, seq) AS op, arg_max_null(vec, seq) AS "values", arg_max_null(meta_title, seq) AS meta_title FROM msgs GROUP BY post_id)
SELECT id, "values", meta_title FROM base WHERE id NOT IN (SELECT id FROM latest)
UNION ALL SELECT id, "values", meta_title FROM latest WHERE op = 'upsert'
