SELECT CAST(post_id AS VARCHAR) AS id,
  CASE WHEN vec IS NULL THEN 'null_vector'
       WHEN len(vec) <> 384 THEN 'wrong_dim'
       WHEN list_bool_or(list_transform(vec, lambda x: x IS NULL)) THEN 'null_element'
       WHEN list_bool_or(list_transform(vec, lambda x: NOT isfinite(x))) THEN 'non_finite'
  END AS reason
FROM post_vectors
