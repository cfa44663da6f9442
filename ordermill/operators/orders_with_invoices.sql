-- Each order paired with each of its invoice rows, orders without invoices kept (DuckDB).
SELECT o.order_id, o.order_ref, o.order_total_amount,
       i.invoice_id, i.invoice_reference, i.invoice_status, i.invoice_amount
FROM po_orders o
LEFT JOIN po_invoices i ON o.order_id = i.order_id
