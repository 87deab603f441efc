SELECT update_id, post_id, reason FROM (
  SELECT DISTINCT update_id, post_id,
    CASE WHEN op IS NULL OR op NOT IN ('upsert', 'delete') THEN 'bad_op'
         WHEN op = 'upsert' AND vec IS NULL THEN 'null_vector'
         WHEN op = 'upsert' AND len(vec) <> 384 THEN 'wrong_dim'
         WHEN op = 'upsert' AND list_bool_or(list_transform(vec, lambda x: x IS NULL)) THEN 'null_element'
         WHEN op = 'upsert' AND list_bool_or(list_transform(vec, lambda x: NOT isfinite(x))) THEN 'non_finite'
    END AS reason
  FROM vector_updates) WHERE reason IS NOT NULL
