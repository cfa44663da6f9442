-- Median order details over the tables of a fresh load (DuckDB).
WITH s AS (
    SELECT row_id, received_at,
           NULLIF(source_file, '') AS source_file,
           NULLIF(order_ref, '') AS order_ref,
           NULLIF(order_date, '') AS order_date,
           NULLIF(order_total_amount, '') AS order_total_amount,
           NULLIF(order_description, '') AS order_description,
           NULLIF(order_status, '') AS order_status,
           NULLIF(order_line_amount, '') AS order_line_amount,
           NULLIF(supplier_name, '') AS supplier_name,
           NULLIF(supp_contact_name, '') AS supp_contact_name,
           NULLIF(supp_address, '') AS supp_address,
           NULLIF(supp_contact_number, '') AS supp_contact_number,
           NULLIF(supp_email, '') AS supp_email,
           NULLIF(invoice_reference, '') AS invoice_reference,
           NULLIF(invoice_date, '') AS invoice_date,
           NULLIF(invoice_status, '') AS invoice_status,
           NULLIF(invoice_hold_reason, '') AS invoice_hold_reason,
           NULLIF(invoice_amount, '') AS invoice_amount,
           NULLIF(invoice_description, '') AS invoice_description
    FROM po_staging
), c AS (
    SELECT *,
           CAST(TRY_CAST(NULLIF(regexp_replace(order_ref, '[^0-9]', '', 'g'), '') AS BIGINT) AS VARCHAR) AS clean_ref,
           list_transform([order_date, invoice_date], lambda t: coalesce(TRY_CAST(regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([0-9]{1,2})[-/. ]([0-9]{4})$', 3) || '-' || regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([0-9]{1,2})[-/. ]([0-9]{4})$', 2) || '-' || regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([0-9]{1,2})[-/. ]([0-9]{4})$', 1) AS DATE), TRY_CAST(regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([A-Za-z]+)[-/. ]([0-9]{4})$', 3) || '-' || CAST(coalesce(nullif(list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([A-Za-z]+)[-/. ]([0-9]{4})$', 2))), 0), nullif(list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([A-Za-z]+)[-/. ]([0-9]{4})$', 2))), 0)) AS VARCHAR) || '-' || regexp_extract(trim(t), '^([0-9]{1,2})[-/. ]([A-Za-z]+)[-/. ]([0-9]{4})$', 1) AS DATE), TRY_CAST(regexp_extract(trim(t), '^([0-9]{4})[-/. ]([0-9]{1,2})[-/. ]([0-9]{1,2})$', 1) || '-' || regexp_extract(trim(t), '^([0-9]{4})[-/. ]([0-9]{1,2})[-/. ]([0-9]{1,2})$', 2) || '-' || regexp_extract(trim(t), '^([0-9]{4})[-/. ]([0-9]{1,2})[-/. ]([0-9]{1,2})$', 3) AS DATE))) AS days,
           list_transform([order_total_amount, order_line_amount, invoice_amount], lambda a: CASE WHEN regexp_full_match(regexp_replace(a, '[^0-9.]', '', 'g'), '[0-9]+[.]?[0-9]*|[.][0-9]+') THEN TRY_CAST(regexp_replace(a, '[^0-9.]', '', 'g') AS DECIMAL(28,6)) END) AS amounts,
           NULLIF(replace(replace(trim(regexp_extract(supp_address, '^([^,]+,[^,]+,[^,]+)', 1)), '-', ''), ',', ''), '') AS address,
           NULLIF(trim(list_filter(string_split(supp_address, ','), lambda x: x <> '')[4]), '') AS town,
           NULLIF(trim(list_filter(string_split(supp_address, ','), lambda x: x <> '')[5]), '') AS country
    FROM s
), p AS (
    SELECT *,
           days[1] AS order_day, days[2] AS invoice_day,
           amounts[1] AS order_total, amounts[2] AS line_amount, amounts[3] AS invoice_value,
           list_sort(list_filter([
               CASE WHEN supplier_name IS NULL THEN 'supplier_name is null' END,
               CASE WHEN clean_ref IS NULL THEN 'order_ref is null' END,
               CASE WHEN days[1] IS NULL THEN 'order_date is null' END,
               CASE WHEN length(supplier_name) > 255 THEN 'supplier_name too long' END,
               CASE WHEN length(supp_contact_name) > 255 THEN 'supp_contact_name too long' END,
               CASE WHEN length(supp_email) > 255 THEN 'supp_email too long' END,
               CASE WHEN length(address) > 500 THEN 'address too long' END,
               CASE WHEN length(town) > 100 THEN 'town too long' END,
               CASE WHEN length(country) > 100 THEN 'country too long' END,
               CASE WHEN length(supp_contact_number) > 50 THEN 'supp_contact_number too long' END,
               CASE WHEN length(clean_ref) > 50 THEN 'order_ref too long' END,
               CASE WHEN length(order_description) > 500 THEN 'order_description too long' END,
               CASE WHEN length(order_status) > 100 THEN 'order_status too long' END,
               CASE WHEN invoice_reference IS NOT NULL AND length(invoice_reference) > 100 THEN 'invoice_reference too long' END,
               CASE WHEN invoice_reference IS NOT NULL AND length(invoice_status) > 100 THEN 'invoice_status too long' END,
               CASE WHEN invoice_reference IS NOT NULL AND length(invoice_hold_reason) > 255 THEN 'invoice_hold_reason too long' END,
               CASE WHEN invoice_reference IS NOT NULL AND length(invoice_description) > 500 THEN 'invoice_description too long' END
           ], lambda x: x IS NOT NULL)) AS reasons
    FROM c
), acc AS (
    SELECT * FROM p WHERE len(reasons) = 0
), sup AS (
    SELECT row_number() OVER (ORDER BY first_row) AS supplier_id, supplier_name,
           f.supp_contact_name AS contact_name, f.address, f.town, f.country,
           f.supp_contact_number AS contact_number, f.supp_email AS email
    FROM (SELECT supplier_name, min(row_id) AS first_row,
                 arg_min({'supp_contact_name': supp_contact_name, 'address': address, 'town': town, 'country': country,
                          'supp_contact_number': supp_contact_number, 'supp_email': supp_email}, row_id) AS f
          FROM acc GROUP BY supplier_name)
), ord AS (
    SELECT row_number() OVER (ORDER BY a.row_id) AS order_id, a.*, sup.supplier_id
    FROM acc a JOIN sup USING (supplier_name)
), ld_orders AS (
    SELECT order_id, supplier_id, clean_ref AS order_ref, order_day AS order_date, order_total AS order_total_amount,
           order_description, order_status
    FROM ord
), ld_items AS (
    SELECT row_number() OVER (ORDER BY row_id) AS item_id, order_id, order_description AS item_description,
           line_amount AS item_amount
    FROM ord WHERE line_amount IS NOT NULL
), ld_invoices AS (
    SELECT row_number() OVER (ORDER BY row_id) AS invoice_id, order_id, invoice_reference, invoice_day AS invoice_date,
           invoice_status, invoice_hold_reason, invoice_value AS invoice_amount, invoice_description
    FROM ord WHERE invoice_reference IS NOT NULL
), v AS (
    SELECT order_total_amount AS x, row_number() OVER (ORDER BY order_total_amount) AS r, count(*) OVER () AS n
    FROM ld_orders WHERE order_total_amount IS NOT NULL
), m AS (
    SELECT CAST(min(x) FILTER (WHERE r = (n + 1) // 2) + min(x) FILTER (WHERE r = n // 2 + 1) AS DECIMAL(38,7)) * 0.5 AS median FROM v
), nearest AS (
    SELECT x FROM v, m ORDER BY abs(x - m.median), x LIMIT 1
), chosen AS (
    SELECT o.* FROM ld_orders o
    WHERE o.order_total_amount = (SELECT x FROM nearest) AND o.supplier_id IN (SELECT supplier_id FROM sup)
    ORDER BY o.order_id LIMIT 1
)
SELECT TRY_CAST(NULLIF(regexp_replace(c.order_ref, '[^0-9]', '', 'g'), '') AS BIGINT) AS order_reference,
       upper(strftime(c.order_date, '%d-%b-%Y')) AS order_date,
       (SELECT array_to_string(list_transform(regexp_extract_all(s.supplier_name, '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
               lambda q: CASE WHEN regexp_matches(q, '^[\p{L}\p{N}]') THEN upper(q[1]) || lower(q[2:]) ELSE q END), '') FROM sup s WHERE s.supplier_id = c.supplier_id) AS supplier_name,
       format('{:,.2f}', round(c.order_total_amount, 2)) AS order_total_amount,
       c.order_status,
       coalesce((SELECT string_agg(i.invoice_reference, '|' ORDER BY i.invoice_reference) FROM ld_invoices i
                 WHERE i.order_id = c.order_id), 'No Invoices') AS invoice_references
FROM chosen c
