WITH idx AS (SELECT CAST(post_id AS VARCHAR) AS id, CAST(vec AS DOUBLE[]) AS v, vec, meta_title, post_id, indexed_at FROM post_vectors WHERE model = 'minilm-l6-v2-384' AND vec IS NOT NULL AND len(vec) = 384 AND list_bool_and(list_transform(vec, lambda x: x IS NOT NULL AND isfinite(x)))), qs AS (SELECT query_id, top_k, CAST(qvec AS DOUBLE[]) AS qv FROM search_queries WHERE qvec IS NOT NULL AND len(qvec) = 384 AND list_bool_and(list_transform(qvec, lambda x: x IS NOT NULL AND isfinite(x)))),
scored AS (SELECT qs.query_id, coalesce(qs.top_k, 5) AS k, idx.id, list_dot_product(idx.v, qs.qv) AS score, idx.meta_title FROM qs, idx),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id) AS rank FROM scored)
SELECT query_id, CAST(rank AS INTEGER) AS rank, id, score, meta_title FROM ranked WHERE rank <= k
