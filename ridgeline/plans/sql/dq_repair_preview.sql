SELECT old_sales, quantity, old_price,
       CASE WHEN old_sales IS NULL OR old_sales <= 0
                 OR (quantity IS NOT NULL AND old_price IS NOT NULL AND old_sales <> quantity * abs(old_price))
            THEN quantity * abs(old_price) ELSE old_sales END AS new_sales,
       CASE WHEN old_price IS NULL OR old_price <= 0
            THEN (CASE WHEN quantity = 0 THEN NULL ELSE old_sales // quantity END) ELSE old_price END AS new_price
FROM (
    SELECT DISTINCT CAST(sls_sales AS BIGINT) AS old_sales, CAST(sls_quantity AS BIGINT) AS quantity,
           CAST(sls_price AS BIGINT) AS old_price
    FROM crm_sales_details
    WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
       OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
       OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price
) triples
ORDER BY new_sales NULLS FIRST, new_price NULLS FIRST, old_sales NULLS FIRST, quantity NULLS FIRST, old_price NULLS FIRST
