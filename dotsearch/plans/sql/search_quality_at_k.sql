WITH idx AS (SELECT CAST(post_id AS VARCHAR) AS id, CAST(vec AS DOUBLE[]) AS v, vec, meta_title, post_id, indexed_at FROM post_vectors WHERE model = 'minilm-l6-v2-384' AND vec IS NOT NULL AND len(vec) = 384 AND list_bool_and(list_transform(vec, lambda x: x IS NOT NULL AND isfinite(x)))), qs AS (SELECT query_id, top_k, CAST(qvec AS DOUBLE[]) AS qv FROM search_queries WHERE qvec IS NOT NULL AND len(qvec) = 384 AND list_bool_and(list_transform(qvec, lambda x: x IS NOT NULL AND isfinite(x)))),
scored AS (SELECT qs.query_id, idx.id, list_dot_product(idx.v, qs.qv) AS score FROM qs, idx),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id) AS rank FROM scored),
top5 AS (SELECT query_id, id FROM ranked WHERE rank <= 5),
grades AS (SELECT query_id, CAST(post_id AS VARCHAR) AS id, avg(grade) AS g FROM relevance_judgments GROUP BY query_id, post_id),
relevant AS (SELECT query_id, id FROM grades WHERE g >= 2),
nrel AS (SELECT query_id, count(*) AS n_relevant FROM relevant GROUP BY query_id),
hits AS (SELECT t.query_id, count(*) AS hits FROM top5 t JOIN relevant r ON r.query_id = t.query_id AND r.id = t.id GROUP BY t.query_id)
SELECT n.query_id, n.n_relevant, coalesce(h.hits, 0) AS hits, coalesce(h.hits, 0) / 5.0 AS precision_at_5,
       coalesce(h.hits, 0) / n.n_relevant AS recall_at_5
FROM nrel n JOIN (SELECT DISTINCT query_id FROM qs) q ON q.query_id = n.query_id LEFT JOIN hits h ON h.query_id = n.query_id
