SELECT DISTINCT 'marital_status' AS mapping_name, cst_marital_status AS raw_value,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS mapped_value
FROM crm_cust_info
UNION ALL
SELECT DISTINCT 'crm_gender', cst_gndr,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END
FROM crm_cust_info
UNION ALL
SELECT DISTINCT 'product_line', prd_line,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END
FROM crm_prd_info
UNION ALL
SELECT DISTINCT 'erp_gender', gen,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END
FROM erp_cust_az12
UNION ALL
SELECT DISTINCT 'country', cntry,
       CASE WHEN trim(cntry, ' ') IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United states'
            ELSE trim(cntry, ' ') END
FROM erp_loc_a101
