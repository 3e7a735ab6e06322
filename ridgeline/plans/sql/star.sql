-- Silver tables and the gold star over the six bronze tables, as CTEs.
-- {as_of} is the run date and {load_time} the load stamp, both SQL literals.
silver_customers AS (
    SELECT cst_id, cst_key,
           trim(cst_firstname, ' ') AS cst_firstname,
           trim(cst_lastname, ' ') AS cst_lastname,
           CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
           CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
           cst_create_date,
           {load_time} AS dwh_create_date
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cst_id
            ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
                     cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST
        ) AS rn
        FROM crm_cust_info
    ) ranked
    WHERE rn = 1
),
silver_products AS (
    SELECT prd_id,
           replace(substring(raw_key, 1, 5), '-', '_') AS cat_id,
           substring(raw_key, 7) AS prd_key,
           prd_nm,
           CAST(coalesce(prd_cost, 0) AS BIGINT) AS prd_cost,
           CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
                WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
           CAST(prd_start_dt AS DATE) AS prd_start_dt,
           CAST(lead(CAST(prd_start_dt AS DATE)) OVER (
               PARTITION BY raw_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id
           ) - 1 AS DATE) AS prd_end_dt,
           {load_time} AS dwh_create_date
    FROM (SELECT *, prd_key AS raw_key FROM crm_prd_info) p
),
silver_sales AS (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id,
           CASE WHEN sls_order_dt = 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8 THEN NULL
                ELSE CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
           CASE WHEN sls_ship_dt = 0 OR length(CAST(sls_ship_dt AS VARCHAR)) <> 8 THEN NULL
                ELSE CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
           CASE WHEN sls_due_dt = 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 THEN NULL
                ELSE CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
           CASE WHEN s IS NULL OR s <= 0 OR (q IS NOT NULL AND p IS NOT NULL AND s <> q * abs(p))
                THEN q * abs(p) ELSE s END AS sls_sales,
           q AS sls_quantity,
           CASE WHEN p IS NULL OR p <= 0 THEN (CASE WHEN q = 0 THEN NULL ELSE s // q END) ELSE p END AS sls_price,
           {load_time} AS dwh_create_date
    FROM (
        SELECT *, CAST(sls_sales AS BIGINT) AS s, CAST(sls_quantity AS BIGINT) AS q, CAST(sls_price AS BIGINT) AS p
        FROM crm_sales_details
    ) raw
),
silver_demographics AS (
    SELECT CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END AS cid,
           CASE WHEN bdate > {as_of} THEN NULL ELSE bdate END AS bdate,
           CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
                WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
           {load_time} AS dwh_create_date
    FROM erp_cust_az12
),
silver_locations AS (
    SELECT replace(cid, '-', '') AS cid,
           CASE WHEN trim(cntry, ' ') IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
                WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
                WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United states'
                ELSE trim(cntry, ' ') END AS cntry,
           {load_time} AS dwh_create_date
    FROM erp_loc_a101
),
silver_categories AS (
    SELECT id, cat, subcat, maintenance, {load_time} AS dwh_create_date FROM erp_px_cat_g1v2
),
dim_customers AS (
    SELECT row_number() OVER (
               ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST,
                        last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST,
                        gender NULLS FIRST, birthdate NULLS FIRST, create_date NULLS FIRST
           ) AS customer_key, *
    FROM (
        SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
               c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
               CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
               d.bdate AS birthdate, c.cst_create_date AS create_date
        FROM silver_customers c
        LEFT JOIN silver_demographics d ON upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
        LEFT JOIN silver_locations l ON upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
        WHERE c.cst_id IS NOT NULL
    ) joined
),
dim_products AS (
    SELECT row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST) AS product_key, *
    FROM (
        SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
               p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory, c.maintenance,
               p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
        FROM silver_products p
        LEFT JOIN silver_categories c ON upper(rtrim(c.id, ' ')) = upper(rtrim(p.cat_id, ' '))
        WHERE p.prd_end_dt IS NULL
    ) joined
),
fact_sales AS (
    SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
           s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
           s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
    FROM silver_sales s
    LEFT JOIN dim_products p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))
    LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
)
