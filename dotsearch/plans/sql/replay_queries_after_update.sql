WITH valid AS (SELECT CAST(post_id AS VARCHAR) AS id, vec AS "values" FROM post_vectors WHERE model = 'minilm-l6-v2-384' AND vec IS NOT NULL AND len(vec) = 384 AND list_bool_and(list_transform(vec, lambda x: x IS NOT NULL AND isfinite(x)))),
msgs AS (SELECT DISTINCT post_id, op, seq, vec FROM vector_updates WHERE (op = 'delete' OR (op = 'upsert' AND vec IS NOT NULL AND len(vec) = 384 AND list_bool_and(list_transform(vec, lambda x: x IS NOT NULL AND isfinite(x)))))),
latest AS (SELECT CAST(post_id AS VARCHAR) AS id, arg_max_null(op, seq) AS op, arg_max_null(vec, seq) AS "values" FROM msgs GROUP BY post_id),
records AS (SELECT 'before' AS side, id, "values" FROM valid
  UNION ALL SELECT 'after', id, "values" FROM valid WHERE id NOT IN (SELECT id FROM latest)
  UNION ALL SELECT 'after', id, "values" FROM latest WHERE op = 'upsert'),
qs AS (SELECT query_id, CAST(qvec AS DOUBLE[]) AS qv FROM search_queries WHERE qvec IS NOT NULL AND len(qvec) = 384 AND list_bool_and(list_transform(qvec, lambda x: x IS NOT NULL AND isfinite(x)))),
scored AS (SELECT query_id, side, id, list_dot_product(CAST("values" AS DOUBLE[]), qv) AS score FROM qs, records),
best AS (SELECT *, row_number() OVER (PARTITION BY query_id, side ORDER BY round(score, 6) DESC, id) AS rank FROM scored QUALIFY rank <= 5),
common AS (SELECT query_id, count(*) AS n FROM (SELECT query_id, id FROM best GROUP BY query_id, id HAVING count(DISTINCT side) = 2) GROUP BY query_id)
SELECT qs.query_id, CAST(coalesce(any_value(common.n), 0) AS INTEGER) AS n_common,
  max(best.id) FILTER (side = 'before' AND rank = 1) AS top_id_before, max(best.id) FILTER (side = 'after' AND rank = 1) AS top_id_after,
  max(score) FILTER (side = 'before' AND rank = 1) AS top_score_before, max(score) FILTER (side = 'after' AND rank = 1) AS top_score_after
FROM qs LEFT JOIN best USING (query_id) LEFT JOIN common USING (query_id) GROUP BY qs.query_id
