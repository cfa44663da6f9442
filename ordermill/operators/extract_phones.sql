-- First 3-4 and 4-4 digit phone patterns of each supplier (DuckDB).
SELECT supplier_id,
       contact_number,
       NULLIF(regexp_extract(contact_number, '[0-9]{3}-[0-9]{4}'), '') AS contact_no_1,
       NULLIF(regexp_extract(contact_number, '[0-9]{4}-[0-9]{4}'), '') AS contact_no_2
FROM po_suppliers
