SELECT category, count(*) AS n FROM (
  SELECT CASE WHEN vec IS NULL THEN 'null_vector'
       WHEN len(vec) <> 384 THEN 'wrong_dim'
       WHEN list_bool_or(list_transform(vec, lambda x: x IS NULL)) THEN 'null_element'
       WHEN list_bool_or(list_transform(vec, lambda x: NOT isfinite(x))) THEN 'non_finite'
       WHEN model <> 'minilm-l6-v2-384' THEN 'other_model'
       WHEN list_bool_and(list_transform(vec, lambda x: x = 0)) THEN 'zero_vector'
       ELSE 'ok' END AS category
  FROM post_vectors) GROUP BY category
