SELECT c.customer_key, c.customer_number, c.first_name, c.last_name, c.country, c.gender,
       CAST(year({as_of}) - year(c.birthdate) AS INTEGER) AS age,
       coalesce(a.total_orders, 0) AS total_orders, a.total_sales, a.total_quantity,
       a.first_order, a.last_order, a.lifespan,
       CASE WHEN a.lifespan >= 12 AND a.total_sales >= 5000 THEN 'VIP'
            WHEN a.lifespan >= 12 AND a.total_sales < 5000 THEN 'Regular' ELSE 'New' END AS customer_segment
FROM dim_customers c
LEFT JOIN (
    SELECT customer_key, count(DISTINCT order_number) AS total_orders,
           CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
           min(order_date) AS first_order, max(order_date) AS last_order,
           CAST(12 * (year(max(order_date)) - year(min(order_date))) + month(max(order_date)) - month(min(order_date)) AS INTEGER) AS lifespan
    FROM fact_sales
    GROUP BY customer_key
) a ON c.customer_key = a.customer_key
