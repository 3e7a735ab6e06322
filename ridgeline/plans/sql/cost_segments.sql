SELECT cost_range, count(product_key) AS total_products
FROM (
    SELECT product_key,
           CASE WHEN cost < 100 THEN 'Below 100'
                WHEN cost BETWEEN 100 AND 500 THEN '100-500'
                WHEN cost > 500 AND cost <= 1000 THEN '500-1000'
                ELSE 'above 1000' END AS cost_range
    FROM dim_products
) banded
GROUP BY cost_range
ORDER BY total_products DESC, cost_range
