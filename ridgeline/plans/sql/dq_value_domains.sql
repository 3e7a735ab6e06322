SELECT DISTINCT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value FROM silver_customers
UNION ALL
SELECT DISTINCT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, cst_gndr AS value FROM silver_customers
UNION ALL
SELECT DISTINCT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, prd_line AS value FROM silver_products
UNION ALL
SELECT DISTINCT 'erp_cust_az12' AS table_name, 'gen' AS column_name, gen AS value FROM silver_demographics
UNION ALL
SELECT DISTINCT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, cntry AS value FROM silver_locations
UNION ALL
SELECT DISTINCT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, cat AS value FROM silver_categories
UNION ALL
SELECT DISTINCT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, subcat AS value FROM silver_categories
UNION ALL
SELECT DISTINCT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, maintenance AS value FROM silver_categories
