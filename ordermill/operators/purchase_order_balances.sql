-- Purchase orders with the sums of their items and invoices, and the amount still open (DuckDB).
WITH item_sums AS (
    SELECT order_id, sum(item_amount) AS item_total FROM po_order_items GROUP BY order_id
), invoice_sums AS (
    SELECT order_id, sum(invoice_amount) AS invoice_total
    FROM (SELECT invoice_id, any_value(order_id) AS order_id, any_value(invoice_amount) AS invoice_amount
          FROM po_invoices GROUP BY invoice_id)
    GROUP BY order_id
)
SELECT supplier_id, order_ref, order_date, order_total_amount, order_status,
       count(*) AS lines,
       CAST(sum(item_total) AS DECIMAL(38,6)) AS item_total,
       CAST(sum(invoice_total) AS DECIMAL(38,6)) AS invoice_total,
       CAST(order_total_amount - coalesce(sum(invoice_total), 0) AS DECIMAL(38,6)) AS open_amount
FROM po_orders LEFT JOIN item_sums USING (order_id) LEFT JOIN invoice_sums USING (order_id)
GROUP BY supplier_id, order_ref, order_date, order_total_amount, order_status
