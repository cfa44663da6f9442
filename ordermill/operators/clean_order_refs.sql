-- Order references reduced to their ASCII digits and read as BIGINT (DuckDB).
SELECT row_id,
       order_ref,
       TRY_CAST(NULLIF(regexp_replace(order_ref, '[^0-9]', '', 'g'), '') AS BIGINT) AS order_reference
FROM po_staging
