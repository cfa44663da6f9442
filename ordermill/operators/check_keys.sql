-- NULL and repeated primary keys, and foreign keys without a parent, of the earlier load (DuckDB).
SELECT 'po_suppliers' AS table_name, 'supplier_id' AS column_name, 'duplicate key' AS problem, supplier_id AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM po_suppliers WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1
UNION ALL
SELECT 'po_orders', 'order_id', 'duplicate key', order_id, CAST(count(*) AS BIGINT)
FROM po_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'po_order_items', 'item_id', 'duplicate key', item_id, CAST(count(*) AS BIGINT)
FROM po_order_items WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1
UNION ALL
SELECT 'po_invoices', 'invoice_id', 'duplicate key', invoice_id, CAST(count(*) AS BIGINT)
FROM po_invoices WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) > 1
UNION ALL
SELECT 'po_orders', 'supplier_id', 'orphan', supplier_id, CAST(count(*) AS BIGINT)
FROM po_orders WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM po_suppliers WHERE supplier_id IS NOT NULL)
GROUP BY supplier_id
UNION ALL
SELECT 'po_order_items', 'order_id', 'orphan', order_id, CAST(count(*) AS BIGINT)
FROM po_order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM po_orders WHERE order_id IS NOT NULL)
GROUP BY order_id
UNION ALL
SELECT 'po_invoices', 'order_id', 'orphan', order_id, CAST(count(*) AS BIGINT)
FROM po_invoices WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM po_orders WHERE order_id IS NOT NULL)
GROUP BY order_id
UNION ALL
SELECT table_name, column_name, 'null key', CAST(NULL AS BIGINT), rows FROM (
    SELECT 'po_suppliers' AS table_name, 'supplier_id' AS column_name, CAST(count(*) FILTER (WHERE supplier_id IS NULL) AS BIGINT) AS rows FROM po_suppliers
    UNION ALL SELECT 'po_orders', 'order_id', CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) FROM po_orders
    UNION ALL SELECT 'po_orders', 'supplier_id', CAST(count(*) FILTER (WHERE supplier_id IS NULL) AS BIGINT) FROM po_orders
    UNION ALL SELECT 'po_order_items', 'item_id', CAST(count(*) FILTER (WHERE item_id IS NULL) AS BIGINT) FROM po_order_items
    UNION ALL SELECT 'po_order_items', 'order_id', CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) FROM po_order_items
    UNION ALL SELECT 'po_invoices', 'invoice_id', CAST(count(*) FILTER (WHERE invoice_id IS NULL) AS BIGINT) FROM po_invoices
    UNION ALL SELECT 'po_invoices', 'order_id', CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) FROM po_invoices
) WHERE rows > 0
