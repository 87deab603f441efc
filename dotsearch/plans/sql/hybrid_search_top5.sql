WITH idx AS (SELECT CAST(post_id AS VARCHAR) AS id, CAST(vec AS DOUBLE[]) AS v, regexp_extract_all(lower(coalesce(meta_title, '')), '[\p{L}\p{N}]+') AS toks FROM post_vectors
  WHERE model = 'minilm-l6-v2-384' AND vec IS NOT NULL AND len(vec) = 384 AND list_bool_and(list_transform(vec, lambda x: x IS NOT NULL AND isfinite(x)))),
qs AS (SELECT query_id, CAST(qvec AS DOUBLE[]) AS qv, list_distinct(regexp_extract_all(lower(coalesce(query_text, '')), '[\p{L}\p{N}]+')) AS toks FROM search_queries
  WHERE qvec IS NOT NULL AND len(qvec) = 384 AND list_bool_and(list_transform(qvec, lambda x: x IS NOT NULL AND isfinite(x)))),
size AS (SELECT count(*) AS records, avg(len(toks)) AS mean_length FROM idx),
held AS (SELECT id, len AS l, tok, count(*) AS f FROM (SELECT id, len(toks) AS len, unnest(toks) AS tok FROM idx) GROUP BY ALL),
rarity AS (SELECT tok, ln(1 + (any_value(records) - count(*) + 0.5) / (count(*) + 0.5)) AS w FROM held, size GROUP BY tok),
asked AS (SELECT query_id, unnest(toks) AS tok FROM qs),
words AS (SELECT query_id, id, sum(w * 2.2 * f / (f + 0.3 + 0.9 * l / mean_length)) AS k FROM asked JOIN held USING (tok) JOIN rarity USING (tok), size GROUP BY query_id, id),
best AS (SELECT query_id, max(k) AS top FROM words GROUP BY query_id),
scored AS (SELECT qs.query_id, idx.id, 0.5 * list_dot_product(idx.v, qs.qv) + coalesce(0.5 * k / top, 0) AS score
  FROM qs CROSS JOIN idx LEFT JOIN words ON words.query_id = qs.query_id AND words.id = idx.id LEFT JOIN best ON best.query_id = qs.query_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id) AS rank FROM scored)
SELECT query_id, CAST(rank AS INTEGER) AS rank, id, score FROM ranked WHERE rank <= 5
