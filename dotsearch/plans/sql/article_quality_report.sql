WITH missing(tok) AS (VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'), ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')),
vals AS (
  SELECT 'title' AS column_name, title AS v FROM articles
  UNION ALL SELECT 'subtitle', subtitle FROM articles),
flags AS (
  SELECT column_name,
    v IS NULL AS f_null,
    coalesce(v IN (SELECT tok FROM missing), false) AS f_missing_token,
    coalesce(length(v) > 0 AND regexp_full_match(v, '[ \t\r\n]+'), false) AS f_blank,
    coalesce(regexp_matches(v, '[\r\n]'), false) AS f_multiline,
    coalesce(starts_with(v, ' ') OR ends_with(v, ' '), false) AS f_edge_space,
    coalesce(length(v) > 1000, false) AS f_long
  FROM vals)
SELECT column_name, metric, n_rows FROM (
  SELECT column_name, count_if(f_null) AS "null", count_if(f_missing_token) AS missing_token,
         count_if(f_blank) AS blank, count_if(f_multiline) AS multiline,
         count_if(f_edge_space) AS edge_space, count_if(f_long) AS long
  FROM flags GROUP BY column_name)
UNPIVOT (n_rows FOR metric IN ("null", missing_token, blank, multiline, edge_space, long))
