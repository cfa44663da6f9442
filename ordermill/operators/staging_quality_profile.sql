-- Missing, unusable and usable counts of each converted staging column (DuckDB).
WITH raw AS (
    SELECT *, list_transform([order_date, invoice_date], lambda t: coalesce(TRY_CAST(regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([0-9]{1,2})[-/. ]([0-9]{4})$', 3) || '-' || regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([0-9]{1,2})[-/. ]([0-9]{4})$', 2) || '-' || regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([0-9]{1,2})[-/. ]([0-9]{4})$', 1) AS DATE), TRY_CAST(regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([A-Za-z]+)[-/. ]([0-9]{4})$', 3) || '-' || CAST(coalesce(nullif(list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([A-Za-z]+)[-/. ]([0-9]{4})$', 2))), 0), nullif(list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([A-Za-z]+)[-/. ]([0-9]{4})$', 2))), 0)) AS VARCHAR) || '-' || regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([A-Za-z]+)[-/. ]([0-9]{4})$', 1) AS DATE), TRY_CAST(regexp_extract(trim(t), '^([0-9]{4})[-/. ]([0-9]{1,2})[-/. ]([0-9]{1,2})$', 1) || '-' || regexp_extract(trim(t), '^([0-9]{4})[-/. ]([0-9]{1,2})[-/. ]([0-9]{1,2})$', 2) || '-' || regexp_extract(trim(t), '^([0-9]{4})[-/. ]([0-9]{1,2})[-/. ]([0-9]{1,2})$', 3) AS DATE))) AS days,
           list_transform([order_total_amount, order_line_amount, invoice_amount], lambda a: CASE WHEN regexp_full_match(regexp_replace(a, '[^0-9.]', '', 'g'), '[0-9]+[.]?[0-9]*|[.][0-9]+') THEN TRY_CAST(regexp_replace(a, '[^0-9.]', '', 'g') AS DECIMAL(28,6)) END) AS amounts,
           TRY_CAST(NULLIF(regexp_replace(order_ref, '[^0-9]', '', 'g'), '') AS BIGINT) AS ref
    FROM po_staging
), counts AS (
    SELECT count(*) AS rows,
           count(*) FILTER (WHERE supplier_name IS NULL OR supplier_name = '') AS n1, 0 AS i1,
           count(*) FILTER (WHERE order_ref IS NULL OR order_ref = '') AS n2,
           count(*) FILTER (WHERE NOT (order_ref IS NULL OR order_ref = '') AND ref IS NULL) AS i2,
           count(*) FILTER (WHERE order_date IS NULL OR order_date = '') AS n3,
           count(*) FILTER (WHERE NOT (order_date IS NULL OR order_date = '') AND days[1] IS NULL) AS i3,
           count(*) FILTER (WHERE order_total_amount IS NULL OR order_total_amount = '') AS n4,
           count(*) FILTER (WHERE NOT (order_total_amount IS NULL OR order_total_amount = '') AND amounts[1] IS NULL) AS i4,
           count(*) FILTER (WHERE order_line_amount IS NULL OR order_line_amount = '') AS n5,
           count(*) FILTER (WHERE NOT (order_line_amount IS NULL OR order_line_amount = '') AND amounts[2] IS NULL) AS i5,
           count(*) FILTER (WHERE invoice_date IS NULL OR invoice_date = '') AS n6,
           count(*) FILTER (WHERE NOT (invoice_date IS NULL OR invoice_date = '') AND days[2] IS NULL) AS i6,
           count(*) FILTER (WHERE invoice_amount IS NULL OR invoice_amount = '') AS n7,
           count(*) FILTER (WHERE NOT (invoice_amount IS NULL OR invoice_amount = '') AND amounts[3] IS NULL) AS i7
    FROM raw
)
SELECT column_name, CAST(rows AS BIGINT) AS rows, CAST(null_rows AS BIGINT) AS null_rows,
       CAST(invalid_rows AS BIGINT) AS invalid_rows, CAST(rows - null_rows - invalid_rows AS BIGINT) AS valid_rows
FROM (
    SELECT 'supplier_name' AS column_name, rows, n1 AS null_rows, i1 AS invalid_rows FROM counts
    UNION ALL SELECT 'order_ref', rows, n2, i2 FROM counts
    UNION ALL SELECT 'order_date', rows, n3, i3 FROM counts
    UNION ALL SELECT 'order_total_amount', rows, n4, i4 FROM counts
    UNION ALL SELECT 'order_line_amount', rows, n5, i5 FROM counts
    UNION ALL SELECT 'invoice_date', rows, n6, i6 FROM counts
    UNION ALL SELECT 'invoice_amount', rows, n7, i7 FROM counts
)
