SELECT order_year, order_month, order_lines, shipped_lines, avg_days_to_ship, late_lines,
       CASE WHEN due_known = 0 THEN '%'
            ELSE CAST(k // 100 AS VARCHAR)
                 || CASE WHEN k % 100 = 0 THEN ''
                         WHEN k % 10 = 0 THEN '.' || CAST((k % 100) // 10 AS VARCHAR)
                         ELSE '.' || lpad(CAST(k % 100 AS VARCHAR), 2, '0') END
                 || '%' END AS late_share
FROM (
    SELECT *, (20000 * CAST(late_lines AS HUGEINT) + due_known) // nullif(2 * due_known, 0) AS k
    FROM (
        SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
               count(*) AS order_lines,
               count(shipping_date) AS shipped_lines,
               CAST(sum(date_diff('day', order_date, shipping_date)) // count(date_diff('day', order_date, shipping_date)) AS BIGINT)
                   AS avg_days_to_ship,
               count(*) FILTER (WHERE shipping_date > due_date) AS late_lines,
               count(*) FILTER (WHERE shipping_date IS NOT NULL AND due_date IS NOT NULL) AS due_known
        FROM fact_sales
        WHERE order_date IS NOT NULL
        GROUP BY year(order_date), month(order_date)
    ) monthly
) shares
ORDER BY order_year, order_month
