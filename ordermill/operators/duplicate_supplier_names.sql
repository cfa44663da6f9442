-- Supplier names held by two or more suppliers (DuckDB).
SELECT supplier_name, list_sort(list(supplier_id)) AS supplier_ids, CAST(count(*) AS BIGINT) AS holders
FROM po_suppliers
GROUP BY supplier_name
HAVING count(*) > 1
