-- The three helper conversions applied to every staging row (DuckDB).
WITH t AS (
    SELECT row_id, NULLIF(order_ref, '') AS order_ref, NULLIF(order_total_amount, '') AS order_total_amount,
           list_transform([NULLIF(order_date, '')], lambda t: coalesce(TRY_CAST(regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([0-9]{1,2})[-/. ]([0-9]{4})$', 3) || '-' || regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([0-9]{1,2})[-/. ]([0-9]{4})$', 2) || '-' || regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([0-9]{1,2})[-/. ]([0-9]{4})$', 1) AS DATE), TRY_CAST(regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([A-Za-z]+)[-/. ]([0-9]{4})$', 3) || '-' || CAST(coalesce(nullif(list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([A-Za-z]+)[-/. ]([0-9]{4})$', 2))), 0), nullif(list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([A-Za-z]+)[-/. ]([0-9]{4})$', 2))), 0)) AS VARCHAR) || '-' || regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([A-Za-z]+)[-/. ]([0-9]{4})$', 1) AS DATE), TRY_CAST(regexp_extract(trim(t), '^([0-9]{4})[-/. ]([0-9]{1,2})[-/. ]([0-9]{1,2})$', 1) || '-' || regexp_extract(trim(t), '^([0-9]{4})[-/. ]([0-9]{1,2})[-/. ]([0-9]{1,2})$', 2) || '-' || regexp_extract(trim(t), '^([0-9]{4})[-/. ]([0-9]{1,2})[-/. ]([0-9]{1,2})$', 3) AS DATE)))[1] AS parsed
    FROM po_staging
)
SELECT row_id,
       TRY_CAST(NULLIF(regexp_replace(order_ref, '[^0-9]', '', 'g'), '') AS BIGINT) AS order_reference,
       CASE WHEN regexp_full_match(trim(order_total_amount), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
            THEN format('{:,.2f}', round(TRY_CAST(trim(order_total_amount) AS DECIMAL(38,12)), 2)) END AS total_text,
       upper(strftime(parsed, '%d-%b-%Y')) AS order_date_text,
       strftime(parsed, '%Y-%m') AS order_period
FROM t
