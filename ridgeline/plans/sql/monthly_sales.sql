SELECT CAST(month(order_date) AS INTEGER) AS order_month, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, count(DISTINCT customer_key) AS total_customers
FROM fact_sales
WHERE order_date IS NOT NULL
GROUP BY year(order_date), month(order_date)
ORDER BY order_year, order_month
