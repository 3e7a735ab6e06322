SELECT category, CAST(sum(cost) // count(product_key) AS BIGINT) AS avg_cost
FROM dim_products GROUP BY category
ORDER BY avg_cost DESC NULLS LAST, category NULLS FIRST
