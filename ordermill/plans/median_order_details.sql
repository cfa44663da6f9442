-- Details of the lowest-id order at the total nearest the exact median (DuckDB).
WITH v AS (
    SELECT order_total_amount AS x,
           row_number() OVER (ORDER BY order_total_amount) AS r,
           count(*) OVER () AS n
    FROM po_orders
    WHERE order_total_amount IS NOT NULL
), m AS (
    SELECT CAST(min(x) FILTER (WHERE r = (n + 1) // 2) + min(x) FILTER (WHERE r = n // 2 + 1) AS DECIMAL(38,7)) * 0.5 AS median
    FROM v
), nearest AS (
    SELECT x FROM v, m ORDER BY abs(x - m.median), x LIMIT 1
), chosen AS (
    SELECT o.*
    FROM po_orders o
    WHERE o.order_total_amount = (SELECT x FROM nearest)
      AND o.supplier_id IN (SELECT supplier_id FROM po_suppliers)
    ORDER BY o.order_id
    LIMIT 1
)
SELECT TRY_CAST(NULLIF(regexp_replace(c.order_ref, '[^0-9]', '', 'g'), '') AS BIGINT) AS order_reference,
       upper(strftime(c.order_date, '%d-%b-%Y')) AS order_date,
       (SELECT array_to_string(
                   list_transform(
                       regexp_extract_all(s.supplier_name, '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
                       lambda p: CASE WHEN regexp_matches(p, '^[\p{L}\p{N}]') THEN upper(p[1]) || lower(p[2:]) ELSE p END),
                   '')
        FROM po_suppliers s WHERE s.supplier_id = c.supplier_id LIMIT 1) AS supplier_name,
       format('{:,.2f}', round(c.order_total_amount, 2)) AS order_total_amount,
       c.order_status,
       coalesce((SELECT string_agg(i.invoice_reference, '|' ORDER BY i.invoice_reference)
                 FROM po_invoices i WHERE i.order_id = c.order_id), 'No Invoices') AS invoice_references
FROM chosen c
