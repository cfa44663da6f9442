-- Orders with their supplier's name, contact, town and phone text (DuckDB).
SELECT o.order_id, o.supplier_id, o.order_ref, o.order_date, o.order_total_amount, o.order_status,
       s.supplier_name, s.contact_name, s.town, s.contact_number
FROM po_orders o
JOIN po_suppliers s ON o.supplier_id = s.supplier_id
