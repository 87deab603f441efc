SELECT line_no, toks AS tokens, CAST(len(toks) AS INTEGER) AS n_tokens FROM (
  SELECT line_no,
         regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(subtitle, '')), '[\p{L}\p{N}]+') AS toks
  FROM articles)
