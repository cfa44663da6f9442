-- Staging order and invoice dates read day before month in the three accepted forms (DuckDB).
WITH t AS (
    SELECT row_id, trim(order_date) AS od, trim(invoice_date) AS idt FROM po_staging
), parts AS (
    SELECT row_id,
           regexp_extract(od, '^([0-9]{1,2})[-/. ]([0-9]{1,2})[-/. ]([0-9]{4})$', ['d', 'm', 'y']) AS o1,
           regexp_extract(od, '^([0-9]{1,2})[-/. ]([A-Za-z]+)[-/. ]([0-9]{4})$', ['d', 'm', 'y']) AS o2,
           regexp_extract(od, '^([0-9]{4})[-/. ]([0-9]{1,2})[-/. ]([0-9]{1,2})$', ['y', 'm', 'd']) AS o3,
           regexp_extract(idt, '^([0-9]{1,2})[-/. ]([0-9]{1,2})[-/. ]([0-9]{4})$', ['d', 'm', 'y']) AS i1,
           regexp_extract(idt, '^([0-9]{1,2})[-/. ]([A-Za-z]+)[-/. ]([0-9]{4})$', ['d', 'm', 'y']) AS i2,
           regexp_extract(idt, '^([0-9]{4})[-/. ]([0-9]{1,2})[-/. ]([0-9]{1,2})$', ['y', 'm', 'd']) AS i3
    FROM t
), months AS (
    SELECT ['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'] AS short_names,
           ['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october',
            'november', 'december'] AS long_names
)
SELECT row_id,
       coalesce(
           TRY_CAST(o1.y || '-' || o1.m || '-' || o1.d AS DATE),
           TRY_CAST(o2.y || '-' || CAST(coalesce(nullif(list_position(short_names, lower(o2.m)), 0),
                                                   nullif(list_position(long_names, lower(o2.m)), 0)) AS VARCHAR)
                    || '-' || o2.d AS DATE),
           TRY_CAST(o3.y || '-' || o3.m || '-' || o3.d AS DATE)) AS order_date,
       coalesce(
           TRY_CAST(i1.y || '-' || i1.m || '-' || i1.d AS DATE),
           TRY_CAST(i2.y || '-' || CAST(coalesce(nullif(list_position(short_names, lower(i2.m)), 0),
                                                   nullif(list_position(long_names, lower(i2.m)), 0)) AS VARCHAR)
                    || '-' || i2.d AS DATE),
           TRY_CAST(i3.y || '-' || i3.m || '-' || i3.d AS DATE)) AS invoice_date
FROM parts, months
