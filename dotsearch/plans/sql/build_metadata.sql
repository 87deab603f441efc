SELECT line_no, MAP {'title': coalesce(title, '') || ' ' || coalesce(subtitle, '')} AS metadata FROM articles
