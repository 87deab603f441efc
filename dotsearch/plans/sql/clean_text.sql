SELECT line_no, coalesce(title, '') AS title, coalesce(subtitle, '') AS subtitle FROM articles
