-- Supplier monthly summary rows rendered as numbered labelled lines (DuckDB).
WITH g AS (
    SELECT date_trunc('month', o.order_date) AS month, s.supplier_name, s.contact_name, s.contact_number,
           count(*) AS n, sum(o.order_total_amount) AS total
    FROM po_orders o
    JOIN po_suppliers s ON o.supplier_id = s.supplier_id
    WHERE o.order_date BETWEEN DATE '2024-01-01' AND DATE '2024-08-31'
    GROUP BY 1, 2, 3, 4
), f AS (
    SELECT *, strftime(month, '%B %Y') AS order_month,
           coalesce(NULLIF(regexp_extract(contact_number, '[0-9]{3}-[0-9]{4}'), ''), 'N/A') AS contact_no_1,
           coalesce(NULLIF(regexp_extract(contact_number, '[0-9]{4}-[0-9]{4}'), ''), 'N/A') AS contact_no_2,
           n AS total_orders,
           format('{:,.2f}', round(total, 2)) AS order_total_amount
    FROM g
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, month ASC, supplier_name ASC NULLS LAST, contact_name ASC NULLS LAST,
                                        contact_number ASC NULLS LAST) AS BIGINT) AS line_no,
       'Month: ' || coalesce(CAST(order_month AS VARCHAR), '') || ' | ' || 'Supplier Name: ' || coalesce(CAST(supplier_name AS VARCHAR), '') || ' | ' || 'Supplier Contact Name: ' || coalesce(CAST(contact_name AS VARCHAR), '') || ' | ' || 'Contact No. 1: ' || coalesce(CAST(contact_no_1 AS VARCHAR), '') || ' | ' || 'Contact No. 2: ' || coalesce(CAST(contact_no_2 AS VARCHAR), '') || ' | ' || 'Total Orders: ' || coalesce(CAST(total_orders AS VARCHAR), '') || ' | ' || 'Order Total Amount: ' || coalesce(CAST(order_total_amount AS VARCHAR), '') AS line
FROM f
