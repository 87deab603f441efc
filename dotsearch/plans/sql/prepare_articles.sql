WITH missing(tok) AS (VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'), ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')),
cleaned AS (
  SELECT line_no, post_id,
         CASE WHEN title IS NULL OR title IN (SELECT tok FROM missing) THEN '' ELSE title END AS title,
         CASE WHEN subtitle IS NULL OR subtitle IN (SELECT tok FROM missing) THEN '' ELSE subtitle END AS subtitle
  FROM articles)
SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS VARCHAR) AS id, line_no, post_id, title, subtitle,
       title || ' ' || subtitle AS meta_title
FROM cleaned
