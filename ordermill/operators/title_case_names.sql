-- Supplier names with each letter-and-digit run capitalised (DuckDB).
SELECT supplier_id,
       supplier_name,
       array_to_string(
           list_transform(
               regexp_extract_all(supplier_name, '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)'),
               lambda p: CASE WHEN regexp_matches(p, '^[\p{L}\p{N}]') THEN upper(p[1]) || lower(p[2:]) ELSE p END),
           '') AS supplier_name_title
FROM po_suppliers
