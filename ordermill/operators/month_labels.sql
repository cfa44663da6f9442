-- Calendar month of each order with its full and padded labels (DuckDB).
SELECT order_id,
       order_date,
       CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       strftime(order_date, '%B %Y') AS month_label,
       rpad(strftime(order_date, '%B'), 9, ' ') || ' ' || strftime(order_date, '%Y') AS month_label_fixed
FROM po_orders
