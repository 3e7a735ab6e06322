SELECT product_name, total_revenue
FROM (
    SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
    FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
    GROUP BY p.product_name
) per_name
ORDER BY total_revenue ASC NULLS FIRST, product_name NULLS FIRST
LIMIT 5
