SELECT post_id,
       max(line_no) AS line_no,
       arg_max_null(title, line_no) AS title,
       arg_max_null(subtitle, line_no) AS subtitle,
       arg_max_null(publication_id, line_no) AS publication_id,
       count(*) AS n_listings
FROM articles GROUP BY post_id
