-- Per order: invoice rows and the sorted references joined with a pipe (DuckDB).
SELECT order_id,
       CAST(count(*) AS BIGINT) AS invoice_rows,
       string_agg(invoice_reference, '|' ORDER BY invoice_reference) AS invoice_references
FROM po_invoices
GROUP BY order_id
