SELECT p.product_key, p.product_name, p.category, p.subcategory, p.cost,
       CASE WHEN p.cost < 100 THEN 'Below 100'
            WHEN p.cost BETWEEN 100 AND 500 THEN '100-500'
            WHEN p.cost > 500 AND p.cost <= 1000 THEN '500-1000'
            ELSE 'above 1000' END AS cost_range,
       coalesce(a.total_orders, 0) AS total_orders, coalesce(a.total_customers, 0) AS total_customers,
       a.total_sales, a.total_quantity, a.first_order, a.last_order,
       CAST(12 * (year(a.last_order) - year(a.first_order)) + month(a.last_order) - month(a.first_order) AS INTEGER) AS lifespan
FROM dim_products p
LEFT JOIN (
    SELECT product_key, count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS total_customers,
           CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
           min(order_date) AS first_order, max(order_date) AS last_order
    FROM fact_sales
    GROUP BY product_key
) a ON p.product_key = a.product_key
