, lines AS (SELECT row_number() OVER () AS line, * FROM silver_sales),
costed AS (
    SELECT s.line, s.sls_order_dt, s.sls_sales, s.sls_quantity, p.prd_id, p.prd_cost, p.cat_id
    FROM lines s
    LEFT JOIN silver_products p
      ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.prd_key, ' ')) AND s.sls_order_dt IS NOT NULL
     AND coalesce(p.prd_start_dt <= s.sls_order_dt, true) AND coalesce(p.prd_end_dt >= s.sls_order_dt, true)
    QUALIFY row_number() OVER (PARTITION BY s.line ORDER BY p.prd_start_dt DESC NULLS LAST, p.prd_id DESC NULLS LAST) = 1
),
named AS (
    SELECT c.*, (SELECT arg_min(cat, id) FROM silver_categories k WHERE upper(rtrim(k.id, ' ')) = upper(rtrim(c.cat_id, ' '))) AS category,
           prd_id IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AS is_costed
    FROM costed c
)
SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, category,
       CAST(coalesce(sum(sls_sales) FILTER (is_costed), 0) AS BIGINT) AS total_sales,
       CAST(coalesce(sum(sls_quantity * prd_cost) FILTER (is_costed), 0) AS BIGINT) AS total_cost,
       CAST(coalesce(sum(sls_sales - sls_quantity * prd_cost) FILTER (is_costed), 0) AS BIGINT) AS gross_margin,
       CAST(coalesce(sum(sls_sales) FILTER (NOT is_costed), 0) AS BIGINT) AS uncosted_sales
FROM named GROUP BY ALL
