WITH idx AS (SELECT post_id, indexed_at FROM post_vectors
             WHERE model = 'minilm-l6-v2-384' AND vec IS NOT NULL AND len(vec) = 384
               AND list_bool_and(list_transform(vec, lambda x: x IS NOT NULL AND isfinite(x)))),
posts AS (SELECT post_id, max(coalesce(updated_at, published_at)) AS last_change,
                 arg_max_null(publication_id, line_no) AS publication_id
          FROM articles GROUP BY post_id),
st AS (SELECT p.publication_id,
              CASE WHEN i.post_id IS NULL THEN 'missing' WHEN p.last_change > i.indexed_at THEN 'stale' ELSE 'fresh' END AS state
       FROM posts p LEFT JOIN idx i ON i.post_id = p.post_id)
SELECT publication_id, count(*) AS n_posts, count_if(state = 'fresh') AS n_fresh,
       count_if(state = 'stale') AS n_stale, count_if(state = 'missing') AS n_missing
FROM st GROUP BY publication_id
