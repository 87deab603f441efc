WITH old AS (SELECT CAST(post_id AS VARCHAR) AS id, vec AS v, meta_title AS t FROM post_vectors WHERE model = 'minilm-l6-v2-384' AND vec IS NOT NULL AND len(vec) = 384 AND list_bool_and(list_transform(vec, lambda x: x IS NOT NULL AND isfinite(x)))),
msgs AS (SELECT DISTINCT update_id, post_id, op, seq, vec, meta_title FROM vector_updates WHERE (op = 'delete' OR (op = 'upsert' AND vec IS NOT NULL AND len(vec) = 384 AND list_bool_and(list_transform(vec, lambda x: x IS NOT NULL AND isfinite(x)))))),
latest AS (SELECT CAST(post_id AS VARCHAR) AS id, arg_max_null(op, seq) AS op, arg_max_null(vec, seq) AS v, arg_max_null(meta_title, seq) AS t FROM msgs GROUP BY post_id),
new AS (SELECT id, v, t FROM old WHERE id NOT IN (SELECT id FROM latest) UNION ALL SELECT id, v, t FROM latest WHERE op = 'upsert')
SELECT coalesce(o.id, n.id) AS id,
  CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM old o FULL OUTER JOIN new n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.v IS DISTINCT FROM n.v OR o.t IS DISTINCT FROM n.t
