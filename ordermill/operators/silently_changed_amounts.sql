-- Staging amounts that load although signs, letters or currency marks were dropped (DuckDB).
WITH amounts AS (
    SELECT row_id, unnest(['order_total_amount', 'order_line_amount', 'invoice_amount']) AS column_name,
           unnest([order_total_amount, order_line_amount, invoice_amount]) AS raw_value
    FROM po_staging
), cut AS (
    SELECT *, regexp_replace(raw_value, '[0-9., ]', '', 'g') AS dropped, regexp_replace(raw_value, '[^0-9.]', '', 'g') AS kept
    FROM amounts
), loaded AS (
    SELECT *, CASE WHEN regexp_full_match(kept, '[0-9]+[.]?[0-9]*|[.][0-9]+') THEN TRY_CAST(kept AS DECIMAL(28,6)) END AS loaded_value
    FROM cut
)
SELECT row_id, column_name, raw_value, dropped, loaded_value FROM loaded WHERE dropped <> '' AND loaded_value IS NOT NULL
