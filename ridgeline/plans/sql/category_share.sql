SELECT category, total_sales, overall_sales,
       CASE WHEN total_sales IS NULL OR overall_sales IS NULL OR overall_sales = 0 THEN '%'
            ELSE (CASE WHEN sign(total_sales) * sign(overall_sales) < 0 AND k > 0 THEN '-' ELSE '' END)
                 || CAST(k // 100 AS VARCHAR)
                 || CASE WHEN k % 100 = 0 THEN ''
                         WHEN k % 10 = 0 THEN '.' || CAST((k % 100) // 10 AS VARCHAR)
                         ELSE '.' || lpad(CAST(k % 100 AS VARCHAR), 2, '0') END
                 || '%' END AS percentile_of_total
FROM (
    SELECT *,
           (20000 * abs(CAST(total_sales AS HUGEINT)) + abs(CAST(overall_sales AS HUGEINT)))
               // nullif(2 * abs(CAST(overall_sales AS HUGEINT)), 0) AS k
    FROM (
        SELECT category, total_sales, CAST(sum(total_sales) OVER () AS BIGINT) AS overall_sales
        FROM (
            SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
            FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
            GROUP BY p.category
        ) per_category
    ) totals
) shares
ORDER BY total_sales DESC NULLS LAST, category NULLS FIRST
