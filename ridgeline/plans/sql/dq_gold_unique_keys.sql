SELECT 'dim_customers' AS table_name, 'customer_key' AS column_name, CAST(customer_key AS VARCHAR) AS key_value, count(*) AS duplicate_count
FROM dim_customers GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_customers' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS duplicate_count
FROM dim_customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_products' AS table_name, 'product_key' AS column_name, CAST(product_key AS VARCHAR) AS key_value, count(*) AS duplicate_count
FROM dim_products GROUP BY product_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_products' AS table_name, 'product_number' AS column_name, CAST(product_number AS VARCHAR) AS key_value, count(*) AS duplicate_count
FROM dim_products GROUP BY product_number HAVING count(*) > 1
