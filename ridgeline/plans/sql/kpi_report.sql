SELECT measure_name, measure_value FROM (
    SELECT 1 AS i, 'Total Sales' AS measure_name, CAST(sum(sales_amount) AS BIGINT) AS measure_value FROM fact_sales
    UNION ALL SELECT 2, 'Total Quantity', CAST(sum(quantity) AS BIGINT) FROM fact_sales
    UNION ALL SELECT 3, 'Average Price', CAST(sum(price) // count(price) AS BIGINT) FROM fact_sales
    UNION ALL SELECT 4, 'Total Orders', count(DISTINCT order_number) FROM fact_sales
    UNION ALL SELECT 5, 'Total Products', count(DISTINCT product_name) FROM dim_products
    UNION ALL SELECT 6, 'Total Customers', count(*) FROM dim_customers
) kpis
ORDER BY i
