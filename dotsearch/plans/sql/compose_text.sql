SELECT line_no, coalesce(title, '') || ' ' || coalesce(subtitle, '') AS text FROM articles
