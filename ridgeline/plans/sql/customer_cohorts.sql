SELECT cohort_year, order_year, cohort_customers, active_customers, revenue,
       CAST(k // 100 AS VARCHAR)
       || CASE WHEN k % 100 = 0 THEN ''
               WHEN k % 10 = 0 THEN '.' || CAST((k % 100) // 10 AS VARCHAR)
               ELSE '.' || lpad(CAST(k % 100 AS VARCHAR), 2, '0') END
       || '%' AS retention
FROM (
    SELECT a.cohort_year, a.order_year, s.cohort_customers, a.active_customers, a.revenue,
           (20000 * CAST(a.active_customers AS HUGEINT) + s.cohort_customers) // (2 * s.cohort_customers) AS k
    FROM (
        SELECT c.cohort_year, y.order_year, count(*) AS active_customers, CAST(sum(y.rev) AS BIGINT) AS revenue
        FROM (
            SELECT customer_key, CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(sales_amount) AS BIGINT) AS rev
            FROM fact_sales
            WHERE order_date IS NOT NULL AND customer_key IS NOT NULL
            GROUP BY customer_key, year(order_date)
        ) y
        JOIN (
            SELECT customer_key, CAST(min(year(order_date)) AS INTEGER) AS cohort_year
            FROM fact_sales
            WHERE order_date IS NOT NULL AND customer_key IS NOT NULL
            GROUP BY customer_key
        ) c ON y.customer_key = c.customer_key
        GROUP BY c.cohort_year, y.order_year
    ) a
    JOIN (
        SELECT cohort_year, count(*) AS cohort_customers
        FROM (
            SELECT customer_key, min(year(order_date)) AS cohort_year
            FROM fact_sales
            WHERE order_date IS NOT NULL AND customer_key IS NOT NULL
            GROUP BY customer_key
        ) firsts
        GROUP BY cohort_year
    ) s ON a.cohort_year = s.cohort_year
) shares
ORDER BY cohort_year, order_year
