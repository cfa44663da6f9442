-- Order numbers reached from two or more distinct raw references (DuckDB).
WITH r AS (
    SELECT order_ref, TRY_CAST(NULLIF(regexp_replace(order_ref, '[^0-9]', '', 'g'), '') AS BIGINT) AS order_reference
    FROM po_staging
)
SELECT order_reference, list_sort(list(DISTINCT order_ref)) AS raw_refs, CAST(count(*) AS BIGINT) AS rows
FROM r WHERE order_reference IS NOT NULL
GROUP BY order_reference
HAVING count(DISTINCT order_ref) > 1
