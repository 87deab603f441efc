SELECT post_id, indexed_at FROM post_vectors WHERE post_id NOT IN (SELECT post_id FROM articles)
