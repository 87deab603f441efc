SELECT coalesce(title, '') || ' ' || coalesce(subtitle, '') AS text,
       count(*) AS n_rows, count(DISTINCT post_id) AS n_posts, min(line_no) AS first_line_no
FROM articles GROUP BY 1 HAVING count(*) >= 2
