-- Rows read, dropped as copies, set aside without a parent, and kept, per table (DuckDB).
WITH suppliers AS (
    SELECT DISTINCT supplier_id FROM po_suppliers
), orders AS (
    SELECT order_id, any_value(order_total_amount) AS amount, any_value(supplier_id) IN (SELECT supplier_id FROM suppliers) AS kept
    FROM po_orders GROUP BY order_id
), parents AS (
    SELECT order_id FROM orders WHERE kept
), items AS (
    SELECT item_id, any_value(item_amount) AS amount, any_value(order_id) IN (SELECT order_id FROM parents) AS kept
    FROM po_order_items GROUP BY item_id
), invoices AS (
    SELECT invoice_id, any_value(invoice_amount) AS amount, any_value(order_id) IN (SELECT order_id FROM parents) AS kept
    FROM po_invoices GROUP BY invoice_id
), single AS (
    SELECT 'suppliers' AS table_name, CAST(NULL AS DECIMAL(28,6)) AS amount, true AS kept FROM suppliers
    UNION ALL SELECT 'orders', amount, kept FROM orders
    UNION ALL SELECT 'order_items', amount, kept FROM items
    UNION ALL SELECT 'invoices', amount, kept FROM invoices
), sizes AS (
    SELECT 'suppliers' AS table_name, count(*) AS rows_read FROM po_suppliers
    UNION ALL SELECT 'orders', count(*) FROM po_orders
    UNION ALL SELECT 'order_items', count(*) FROM po_order_items
    UNION ALL SELECT 'invoices', count(*) FROM po_invoices
)
SELECT table_name, rows_read, rows_read - count(kept) AS copies_dropped,
       count(*) FILTER (NOT kept) AS rows_set_aside, count(*) FILTER (kept) AS rows_kept,
       sum(amount) FILTER (kept) AS amount_kept
FROM sizes LEFT JOIN single USING (table_name) GROUP BY table_name, rows_read
