SELECT line_no, CAST(row_number() OVER (ORDER BY line_no) - 1 AS VARCHAR) AS id FROM articles
