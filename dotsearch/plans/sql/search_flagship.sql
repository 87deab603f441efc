WITH missing(tok) AS (VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'), ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')),
cleaned AS (
  SELECT line_no,
         CASE WHEN title IS NULL OR title IN (SELECT tok FROM missing) THEN '' ELSE title END AS title,
         CASE WHEN subtitle IS NULL OR subtitle IN (SELECT tok FROM missing) THEN '' ELSE subtitle END AS subtitle
  FROM articles),
prepared AS (SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS VARCHAR) AS id, title || ' ' || subtitle AS meta_title FROM cleaned),
texts AS (SELECT id, meta_title AS text FROM prepared UNION ALL SELECT '__query__', 'what is ethics in AI'),
toks AS (SELECT id, text, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}]+') AS t FROM texts),
codes AS (SELECT id, text, list_transform(t, lambda w: ((('0x' || substr(md5(w), 1, 8))::BIGINT % 384) + 1)
                    * (CASE WHEN substr(md5(w), 9, 1) < '8' THEN 1 ELSE -1 END)) AS c FROM toks),
sums AS (SELECT id, text, list_transform(range(1, 385), lambda b: coalesce(list_sum(list_transform(c, lambda x: CASE WHEN abs(x) = b THEN sign(x) ELSE 0 END)), 0)) AS s FROM codes),
normed AS (SELECT id, text, s, sqrt(list_sum(list_transform(s, lambda v: (v * v)::DOUBLE))) AS nrm FROM sums),
vectors AS (SELECT id, text, list_transform(s, lambda v: CAST(CASE WHEN nrm > 0 THEN v / nrm ELSE 0.0 END AS FLOAT)) AS vals FROM normed),
q AS (SELECT vals AS qv FROM vectors WHERE id = '__query__'),
scored AS (SELECT v.id, v.text AS meta_title, list_dot_product(CAST(v.vals AS DOUBLE[]), CAST(q.qv AS DOUBLE[])) AS score
           FROM vectors v, q WHERE v.id <> '__query__'),
ranked AS (SELECT *, row_number() OVER (ORDER BY round(score, 6) DESC, id) AS rank FROM scored)
SELECT CAST(rank AS INTEGER) AS rank, id, score, substr(meta_title, 1, 50) || '...' AS preview FROM ranked WHERE rank <= 5
