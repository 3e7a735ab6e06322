SELECT 'crm_cust_info' AS table_name, 'cst_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count(cst_id) AS null_count, CAST(NULL AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(cst_key) AS null_count, CAST(max(length(cst_key)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(cst_firstname) AS null_count, CAST(max(length(cst_firstname)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(cst_lastname) AS null_count, CAST(max(length(cst_lastname)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(cst_marital_status) AS null_count, CAST(max(length(cst_marital_status)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(cst_gndr) AS null_count, CAST(max(length(cst_gndr)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_create_date' AS column_name, 'date' AS data_type, count(*) AS row_count, count(*) - count(cst_create_date) AS null_count, CAST(NULL AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count(prd_id) AS null_count, CAST(NULL AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(prd_key) AS null_count, CAST(max(length(prd_key)) AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(prd_nm) AS null_count, CAST(max(length(prd_nm)) AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_cost' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) - count(prd_cost) AS null_count, CAST(NULL AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(prd_line) AS null_count, CAST(max(length(prd_line)) AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_start_dt' AS column_name, 'timestamp_ntz' AS data_type, count(*) AS row_count, count(*) - count(prd_start_dt) AS null_count, CAST(NULL AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_end_dt' AS column_name, 'timestamp_ntz' AS data_type, count(*) AS row_count, count(*) - count(prd_end_dt) AS null_count, CAST(NULL AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(sls_ord_num) AS null_count, CAST(max(length(sls_ord_num)) AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(sls_prd_key) AS null_count, CAST(max(length(sls_prd_key)) AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_cust_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) - count(sls_cust_id) AS null_count, CAST(NULL AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_order_dt' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) - count(sls_order_dt) AS null_count, CAST(NULL AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ship_dt' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) - count(sls_ship_dt) AS null_count, CAST(NULL AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_due_dt' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) - count(sls_due_dt) AS null_count, CAST(NULL AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_sales' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) - count(sls_sales) AS null_count, CAST(NULL AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_quantity' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) - count(sls_quantity) AS null_count, CAST(NULL AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_price' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) - count(sls_price) AS null_count, CAST(NULL AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'cid' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(cid) AS null_count, CAST(max(length(cid)) AS INTEGER) AS max_length FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'bdate' AS column_name, 'date' AS data_type, count(*) AS row_count, count(*) - count(bdate) AS null_count, CAST(NULL AS INTEGER) AS max_length FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(gen) AS null_count, CAST(max(length(gen)) AS INTEGER) AS max_length FROM erp_cust_az12
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cid' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(cid) AS null_count, CAST(max(length(cid)) AS INTEGER) AS max_length FROM erp_loc_a101
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(cntry) AS null_count, CAST(max(length(cntry)) AS INTEGER) AS max_length FROM erp_loc_a101
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'id' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(id) AS null_count, CAST(max(length(id)) AS INTEGER) AS max_length FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(cat) AS null_count, CAST(max(length(cat)) AS INTEGER) AS max_length FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(subcat) AS null_count, CAST(max(length(subcat)) AS INTEGER) AS max_length FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) - count(maintenance) AS null_count, CAST(max(length(maintenance)) AS INTEGER) AS max_length FROM erp_px_cat_g1v2
