-- Monthly order count and total per supplier, 1 January to 31 August 2024, busiest first (DuckDB).
SELECT strftime(date_trunc('month', o.order_date), '%B %Y') AS order_month,
       s.supplier_name,
       s.contact_name,
       coalesce(NULLIF(regexp_extract(s.contact_number, '[0-9]{3}-[0-9]{4}'), ''), 'N/A') AS contact_no_1,
       coalesce(NULLIF(regexp_extract(s.contact_number, '[0-9]{4}-[0-9]{4}'), ''), 'N/A') AS contact_no_2,
       CAST(count(*) AS BIGINT) AS total_orders,
       format('{:,.2f}', round(sum(o.order_total_amount), 2)) AS order_total_amount
FROM po_orders o
JOIN po_suppliers s ON o.supplier_id = s.supplier_id
WHERE o.order_date BETWEEN DATE '2024-01-01' AND DATE '2024-08-31'
GROUP BY date_trunc('month', o.order_date), s.supplier_name, s.contact_name, s.contact_number
ORDER BY count(*) DESC, date_trunc('month', o.order_date) ASC, s.supplier_name ASC NULLS LAST,
         s.contact_name ASC NULLS LAST, s.contact_number ASC NULLS LAST
