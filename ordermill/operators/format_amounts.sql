-- Order totals printed grouped with two decimals, unpadded and in the 15-character layout (DuckDB).
SELECT order_id,
       order_total_amount,
       format('{:,.2f}', round(order_total_amount, 2)) AS total_text,
       CASE WHEN order_total_amount IS NULL THEN NULL
            WHEN abs(round(order_total_amount, 2)) >= 1000000000 THEN repeat('#', 15)
            ELSE lpad(format('{:,.2f}', round(order_total_amount, 2)), 15, ' ') END AS total_fixed
FROM po_orders
