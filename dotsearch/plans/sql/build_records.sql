SELECT CAST(post_id AS VARCHAR) AS id, vec AS "values", MAP {'title': meta_title} AS metadata FROM post_vectors
