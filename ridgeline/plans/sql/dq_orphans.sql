SELECT 'sales_without_product' AS check_name, sls_prd_key AS orphan_key, count(*) AS row_count
FROM crm_sales_details s
WHERE sls_prd_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_products p WHERE upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' ')))
GROUP BY sls_prd_key
UNION ALL
SELECT 'sales_without_customer', CAST(sls_cust_id AS VARCHAR), count(*)
FROM crm_sales_details s
WHERE sls_cust_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_id = s.sls_cust_id)
GROUP BY sls_cust_id
UNION ALL
SELECT 'erp_customer_without_crm', cid, count(*)
FROM silver_demographics d
WHERE cid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' ')))
GROUP BY cid
