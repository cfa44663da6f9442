-- Monthly supplier totals kept current by the streaming job (DuckDB).
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
       s.supplier_name, s.contact_name, s.contact_number,
       CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(o.order_total_amount) AS DECIMAL(38,6)) AS order_total
FROM po_orders o
JOIN po_suppliers s ON o.supplier_id = s.supplier_id
GROUP BY 1, 2, 3, 4
