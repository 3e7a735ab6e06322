SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(price) // count(price) AS BIGINT) AS avg_price
FROM fact_sales
