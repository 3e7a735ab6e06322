SELECT * FROM (
    SELECT customer_key, CAST(sum(sales_amount) AS BIGINT) AS total_spending,
           min(order_date) AS first_order, max(order_date) AS last_order,
           CAST(12 * (year(max(order_date)) - year(min(order_date))) + month(max(order_date)) - month(min(order_date)) AS INTEGER) AS lifespan
    FROM fact_sales
    GROUP BY customer_key
) lifespans
