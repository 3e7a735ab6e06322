SELECT (SELECT count(product_name) FROM dim_products) AS total_products,
       (SELECT count(customer_key) FROM dim_customers) AS total_customers,
       (SELECT count(DISTINCT customer_key) FROM fact_sales) AS ordering_customers
