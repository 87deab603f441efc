WITH n AS (SELECT trim(regexp_replace(lower(query_text), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ') AS query_norm, client FROM search_queries WHERE query_text IS NOT NULL),
c AS (SELECT query_norm, count(*) AS n_queries, count(DISTINCT client) AS n_clients FROM n WHERE length(query_norm) > 0 GROUP BY query_norm)
SELECT CAST(row_number() OVER (ORDER BY n_queries DESC, query_norm) AS INTEGER) AS rank, query_norm, n_queries, n_clients
FROM c ORDER BY n_queries DESC, query_norm LIMIT 20
