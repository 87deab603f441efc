SELECT to_timestamp(floor(epoch(asked_at) / 3600) * 3600) AS hour_start, count(*) AS n_queries,
       count(DISTINCT CASE WHEN length(trim(regexp_replace(lower(query_text), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ')) > 0 THEN trim(regexp_replace(lower(query_text), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ') END) AS n_texts
FROM search_queries GROUP BY 1
