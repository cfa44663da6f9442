-- Count of non-NULL order totals and their exact median (DuckDB).
WITH v AS (
    SELECT order_total_amount AS x,
           row_number() OVER (ORDER BY order_total_amount) AS r,
           count(*) OVER () AS n
    FROM po_orders
    WHERE order_total_amount IS NOT NULL
)
SELECT (SELECT CAST(count(order_total_amount) AS BIGINT) FROM po_orders) AS total_count,
       (SELECT CAST(CAST(min(x) FILTER (WHERE r = (n + 1) // 2) + min(x) FILTER (WHERE r = n // 2 + 1) AS DECIMAL(38,7)) * 0.5
                    AS DECIMAL(38,7))
        FROM v) AS median_total
