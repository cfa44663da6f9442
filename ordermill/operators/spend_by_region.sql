-- Purchase orders and their totals at four levels, from supplier to all (DuckDB).
WITH bought AS (
    SELECT DISTINCT supplier_id, order_ref, order_date, order_total_amount, order_status FROM po_orders
), placed AS (
    SELECT country, town, supplier_id, supplier_name, order_total_amount FROM bought JOIN po_suppliers USING (supplier_id)
)
SELECT 'supplier' AS level, country, town, supplier_id, supplier_name,
       count(*) AS purchase_orders, sum(order_total_amount) AS order_total
FROM placed GROUP BY country, town, supplier_id, supplier_name
UNION ALL
SELECT 'town', country, town, NULL, NULL, count(*), sum(order_total_amount) FROM placed GROUP BY country, town
UNION ALL
SELECT 'country', country, NULL, NULL, NULL, count(*), sum(order_total_amount) FROM placed GROUP BY country
UNION ALL
SELECT 'all', NULL, NULL, NULL, NULL, count(*), sum(order_total_amount) FROM placed
