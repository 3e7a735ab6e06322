SELECT count(order_number) AS total_order_lines, count(DISTINCT order_number) AS total_orders
FROM fact_sales
