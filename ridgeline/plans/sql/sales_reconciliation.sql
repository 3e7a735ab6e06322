, years AS (
    SELECT year(sls_order_dt) AS y, 1 AS silver_lines, 0 AS gold_lines, 0 AS raw, sls_sales AS silver, 0 AS gold FROM silver_sales
    UNION ALL
    SELECT year(order_date), 0, 1, 0, 0, sales_amount FROM fact_sales
    UNION ALL
    SELECT CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8
                THEN year(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')) END, 0, 0, sls_sales, 0, 0
    FROM crm_sales_details
)
SELECT CAST(y AS INTEGER) AS order_year, CAST(sum(silver_lines) AS BIGINT) AS silver_lines, CAST(sum(gold_lines) AS BIGINT) AS gold_lines,
       CAST(sum(raw) AS BIGINT) AS raw_amount, CAST(sum(silver) AS BIGINT) AS silver_amount, CAST(sum(gold) AS BIGINT) AS gold_amount,
       CAST(sum(silver) - sum(raw) AS BIGINT) AS repair_effect, CAST(sum(gold) - sum(silver) AS BIGINT) AS join_effect
FROM years GROUP BY y
