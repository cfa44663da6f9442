-- NOT NULL and length rules of the targets that staging rows would break (DuckDB).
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
)
SELECT row_id, v.table_name, v.column_name, v.rule FROM (
    SELECT row_id, unnest(list_filter([
        CASE WHEN supplier_name IS NULL THEN {'table_name': 'suppliers', 'column_name': 'supplier_name', 'rule': 'not null'} END,
        CASE WHEN length(supplier_name) > 255 THEN {'table_name': 'suppliers', 'column_name': 'supplier_name', 'rule': 'too long'} END,
        CASE WHEN length(supp_contact_name) > 255 THEN {'table_name': 'suppliers', 'column_name': 'contact_name', 'rule': 'too long'} END,
        CASE WHEN length(address) > 500 THEN {'table_name': 'suppliers', 'column_name': 'address', 'rule': 'too long'} END,
        CASE WHEN length(town) > 100 THEN {'table_name': 'suppliers', 'column_name': 'town', 'rule': 'too long'} END,
        CASE WHEN length(country) > 100 THEN {'table_name': 'suppliers', 'column_name': 'country', 'rule': 'too long'} END,
        CASE WHEN length(supp_contact_number) > 50 THEN {'table_name': 'suppliers', 'column_name': 'contact_number', 'rule': 'too long'} END,
        CASE WHEN length(supp_email) > 255 THEN {'table_name': 'suppliers', 'column_name': 'email', 'rule': 'too long'} END,
        CASE WHEN clean_ref IS NULL THEN {'table_name': 'orders', 'column_name': 'order_ref', 'rule': 'not null'} END,
        CASE WHEN length(clean_ref) > 50 THEN {'table_name': 'orders', 'column_name': 'order_ref', 'rule': 'too long'} END,
        CASE WHEN order_day IS NULL THEN {'table_name': 'orders', 'column_name': 'order_date', 'rule': 'not null'} END,
        CASE WHEN length(order_description) > 500 THEN {'table_name': 'orders', 'column_name': 'order_description', 'rule': 'too long'} END,
        CASE WHEN length(order_status) > 100 THEN {'table_name': 'orders', 'column_name': 'order_status', 'rule': 'too long'} END,
        CASE WHEN line_amount IS NOT NULL AND length(order_description) > 500 THEN {'table_name': 'order_items', 'column_name': 'item_description', 'rule': 'too long'} END,
        CASE WHEN invoice_reference IS NOT NULL AND length(invoice_reference) > 100 THEN {'table_name': 'invoices', 'column_name': 'invoice_reference', 'rule': 'too long'} END,
        CASE WHEN invoice_reference IS NOT NULL AND length(invoice_status) > 100 THEN {'table_name': 'invoices', 'column_name': 'invoice_status', 'rule': 'too long'} END,
        CASE WHEN invoice_reference IS NOT NULL AND length(invoice_hold_reason) > 255 THEN {'table_name': 'invoices', 'column_name': 'invoice_hold_reason', 'rule': 'too long'} END,
        CASE WHEN invoice_reference IS NOT NULL AND length(invoice_description) > 500 THEN {'table_name': 'invoices', 'column_name': 'invoice_description', 'rule': 'too long'} END
    ], lambda x: x IS NOT NULL)) AS v
    FROM p
)
