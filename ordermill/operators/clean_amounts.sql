-- The three staging amounts, digits and dots kept, read as DECIMAL(28,6) (DuckDB).
WITH kept AS (
    SELECT row_id,
           regexp_replace(order_total_amount, '[^0-9.]', '', 'g') AS t,
           regexp_replace(order_line_amount, '[^0-9.]', '', 'g') AS l,
           regexp_replace(invoice_amount, '[^0-9.]', '', 'g') AS i
    FROM po_staging
)
SELECT row_id,
       CASE WHEN regexp_full_match(t, '[0-9]+[.]?[0-9]*|[.][0-9]+') THEN TRY_CAST(t AS DECIMAL(28,6)) END AS order_total_amount,
       CASE WHEN regexp_full_match(l, '[0-9]+[.]?[0-9]*|[.][0-9]+') THEN TRY_CAST(l AS DECIMAL(28,6)) END AS order_line_amount,
       CASE WHEN regexp_full_match(i, '[0-9]+[.]?[0-9]*|[.][0-9]+') THEN TRY_CAST(i AS DECIMAL(28,6)) END AS invoice_amount
FROM kept
