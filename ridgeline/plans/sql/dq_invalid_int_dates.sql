SELECT 'sls_order_dt' AS column_name, nullif(sls_order_dt, 0) AS bad_value FROM crm_sales_details
WHERE sls_order_dt <= 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8 OR sls_order_dt > 20500101 OR sls_order_dt < 19000101
UNION ALL
SELECT 'sls_ship_dt' AS column_name, nullif(sls_ship_dt, 0) AS bad_value FROM crm_sales_details
WHERE sls_ship_dt <= 0 OR length(CAST(sls_ship_dt AS VARCHAR)) <> 8 OR sls_ship_dt > 20500101 OR sls_ship_dt < 19000101
UNION ALL
SELECT 'sls_due_dt' AS column_name, nullif(sls_due_dt, 0) AS bad_value FROM crm_sales_details
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 OR sls_due_dt > 20500101 OR sls_due_dt < 19000101
