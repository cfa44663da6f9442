-- Supplier address text split by comma position into address, town and country (DuckDB).
SELECT row_id,
       supp_address,
       NULLIF(replace(replace(trim(regexp_extract(supp_address, '^([^,]+,[^,]+,[^,]+)', 1)), '-', ''), ',', ''), '') AS address,
       NULLIF(trim(list_filter(string_split(supp_address, ','), lambda x: x <> '')[4]), '') AS town,
       NULLIF(trim(list_filter(string_split(supp_address, ','), lambda x: x <> '')[5]), '') AS country
FROM po_staging
