-- Invoice status spellings that differ from their canonical form only by case or spaces (DuckDB).
WITH found AS (
    SELECT 'po_staging' AS source, NULLIF(invoice_status, '') AS invoice_status FROM po_staging
    UNION ALL
    SELECT 'po_invoices', invoice_status FROM po_invoices
), counted AS (
    SELECT source, invoice_status, CAST(count(*) AS BIGINT) AS rows FROM found WHERE invoice_status IS NOT NULL GROUP BY 1, 2
), canon AS (
    SELECT *, array_to_string(list_transform(string_split(trim(lower(invoice_status)), ' '),
                                             lambda w: upper(w[1]) || w[2:]), ' ') AS canonical_status
    FROM counted
)
SELECT source, invoice_status, canonical_status, rows FROM canon WHERE invoice_status <> canonical_status
