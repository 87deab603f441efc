WITH missing(tok) AS (VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'), ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')),
latest AS (SELECT post_id, arg_max_null(title, line_no) AS title, arg_max_null(subtitle, line_no) AS subtitle FROM articles GROUP BY post_id),
texts AS (SELECT CAST(post_id AS VARCHAR) AS id, (CASE WHEN title IS NULL OR title IN (SELECT tok FROM missing) THEN '' ELSE title END) || ' ' || (CASE WHEN subtitle IS NULL OR subtitle IN (SELECT tok FROM missing) THEN '' ELSE subtitle END) AS text FROM latest),
toks AS (SELECT id, text, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}]+') AS t FROM texts),
codes AS (SELECT id, text, list_transform(t, lambda w: ((('0x' || substr(md5(w), 1, 8))::BIGINT % 384) + 1)
                    * (CASE WHEN substr(md5(w), 9, 1) < '8' THEN 1 ELSE -1 END)) AS c FROM toks),
sums AS (SELECT id, text, list_transform(range(1, 385), lambda b: coalesce(list_sum(list_transform(c, lambda x: CASE WHEN abs(x) = b THEN sign(x) ELSE 0 END)), 0)) AS s FROM codes),
normed AS (SELECT id, text, s, sqrt(list_sum(list_transform(s, lambda v: (v * v)::DOUBLE))) AS nrm FROM sums),
vectors AS (SELECT id, text, list_transform(s, lambda v: CAST(CASE WHEN nrm > 0 THEN v / nrm ELSE 0.0 END AS FLOAT)) AS vals FROM normed)
SELECT id, vals AS "values", text AS meta_title FROM vectors
