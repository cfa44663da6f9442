-- Per landing file: rows with a readable order date and those received 30 or more days after it (DuckDB).
WITH d AS (
    SELECT source_file,
           datediff('day', list_transform([NULLIF(order_date, '')], lambda t: coalesce(TRY_CAST(regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([0-9]{1,2})[-/. ]([0-9]{4})$', 3) || '-' || regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([0-9]{1,2})[-/. ]([0-9]{4})$', 2) || '-' || regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([0-9]{1,2})[-/. ]([0-9]{4})$', 1) AS DATE), TRY_CAST(regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([A-Za-z]+)[-/. ]([0-9]{4})$', 3) || '-' || CAST(coalesce(nullif(list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([A-Za-z]+)[-/. ]([0-9]{4})$', 2))), 0), nullif(list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([A-Za-z]+)[-/. ]([0-9]{4})$', 2))), 0)) AS VARCHAR) || '-' || regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([A-Za-z]+)[-/. ]([0-9]{4})$', 1) AS DATE), TRY_CAST(regexp_extract(trim(t), '^([0-9]{4})[-/. ]([0-9]{1,2})[-/. ]([0-9]{1,2})$', 1) || '-' || regexp_extract(trim(t), '^([0-9]{4})[-/. ]([0-9]{1,2})[-/. ]([0-9]{1,2})$', 2) || '-' || regexp_extract(trim(t), '^([0-9]{4})[-/. ]([0-9]{1,2})[-/. ]([0-9]{1,2})$', 3) AS DATE)))[1], CAST(received_at AS DATE)) AS delay_days
    FROM po_staging
)
SELECT source_file, CAST(count(delay_days) AS BIGINT) AS dated_rows, CAST(count(*) FILTER (WHERE delay_days >= 30) AS BIGINT) AS late_rows,
       CAST(max(delay_days) AS INTEGER) AS max_delay_days
FROM d
GROUP BY source_file
