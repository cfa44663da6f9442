-- The existing order total nearest the exact median, the lower one on a tie (DuckDB).
WITH v AS (
    SELECT order_total_amount AS x,
           row_number() OVER (ORDER BY order_total_amount) AS r,
           count(*) OVER () AS n
    FROM po_orders
    WHERE order_total_amount IS NOT NULL
), m AS (
    SELECT CAST(min(x) FILTER (WHERE r = (n + 1) // 2) + min(x) FILTER (WHERE r = n // 2 + 1) AS DECIMAL(38,7)) * 0.5 AS median
    FROM v
)
SELECT (SELECT x FROM v, m ORDER BY abs(x - m.median), x LIMIT 1) AS nearest_total
