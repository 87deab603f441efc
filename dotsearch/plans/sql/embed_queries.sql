WITH texts AS (SELECT query_id, query_text AS text FROM search_queries WHERE query_text IS NOT NULL),
toks AS (SELECT query_id, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}]+') AS t FROM texts),
codes AS (SELECT query_id, list_transform(t, lambda w: ((('0x' || substr(md5(w), 1, 8))::BIGINT % 384) + 1)
                    * (CASE WHEN substr(md5(w), 9, 1) < '8' THEN 1 ELSE -1 END)) AS c FROM toks),
sums AS (SELECT query_id, list_transform(range(1, 385), lambda b: coalesce(list_sum(list_transform(c, lambda x: CASE WHEN abs(x) = b THEN sign(x) ELSE 0 END)), 0)) AS s FROM codes),
normed AS (SELECT query_id, s, sqrt(list_sum(list_transform(s, lambda v: (v * v)::DOUBLE))) AS nrm FROM sums),
vectors AS (SELECT query_id, list_transform(s, lambda v: CAST(CASE WHEN nrm > 0 THEN v / nrm ELSE 0.0 END AS FLOAT)) AS vals FROM normed)
SELECT query_id, vals AS "values" FROM vectors
