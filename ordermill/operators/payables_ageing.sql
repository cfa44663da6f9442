-- Pending invoices per supplier by age on 31 August 2024 (DuckDB).
WITH pending AS (
    SELECT invoice_id, any_value(order_id) AS order_id, any_value(invoice_amount) AS amount,
           date_diff('day', any_value(invoice_date), DATE '2024-08-31') AS age
    FROM po_invoices WHERE invoice_status = 'Pending' GROUP BY invoice_id
)
SELECT supplier_id, supplier_name, count(*) AS invoices,
       coalesce(sum(amount), 0) AS amount_pending,
       coalesce(sum(amount) FILTER (age <= 30), 0) AS days_0_30,
       coalesce(sum(amount) FILTER (age > 30 AND age <= 60), 0) AS days_31_60,
       coalesce(sum(amount) FILTER (age > 60 AND age <= 90), 0) AS days_61_90,
       coalesce(sum(amount) FILTER (age > 90), 0) AS days_over_90,
       coalesce(sum(amount) FILTER (age IS NULL), 0) AS undated
FROM pending JOIN po_orders USING (order_id) JOIN po_suppliers USING (supplier_id)
WHERE age IS NULL OR age >= 0
GROUP BY supplier_id, supplier_name
