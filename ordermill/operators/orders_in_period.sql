-- Orders dated 1 January to 31 August 2024, both included (DuckDB).
SELECT order_id, supplier_id, order_ref, order_date, order_total_amount, order_description, order_status
FROM po_orders
WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-08-31'
