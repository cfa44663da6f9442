-- Order dates as DD-MON-YYYY and YYYY-MM (DuckDB).
SELECT order_id,
       order_date,
       upper(strftime(order_date, '%d-%b-%Y')) AS order_date_text,
       strftime(order_date, '%Y-%m') AS order_period
FROM po_orders
