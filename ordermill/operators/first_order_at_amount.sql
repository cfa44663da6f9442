-- Lowest-id order at the total nearest the median whose supplier exists (DuckDB).
WITH v AS (
    SELECT order_total_amount AS x,
           row_number() OVER (ORDER BY order_total_amount) AS r,
           count(*) OVER () AS n
    FROM po_orders
    WHERE order_total_amount IS NOT NULL
), m AS (
    SELECT CAST(min(x) FILTER (WHERE r = (n + 1) // 2) + min(x) FILTER (WHERE r = n // 2 + 1) AS DECIMAL(38,7)) * 0.5 AS median
    FROM v
), nearest AS (
    SELECT x FROM v, m ORDER BY abs(x - m.median), x LIMIT 1
)
SELECT o.order_id, o.supplier_id, o.order_ref, o.order_date, o.order_total_amount, o.order_description, o.order_status
FROM po_orders o
WHERE o.order_total_amount = (SELECT x FROM nearest)
  AND o.supplier_id IN (SELECT supplier_id FROM po_suppliers)
ORDER BY o.order_id
LIMIT 1
