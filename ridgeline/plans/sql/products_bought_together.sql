, held AS (
    SELECT DISTINCT f.order_number, p.product_name
    FROM fact_sales f JOIN dim_products p USING (product_key) WHERE p.product_name IS NOT NULL
),
orders AS (SELECT product_name, count(*) AS n FROM held GROUP BY product_name)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS orders_together,
       any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_number) FROM fact_sales)
           / (CAST(any_value(x.n) AS DOUBLE) * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.order_number = b.order_number AND a.product_name < b.product_name
JOIN orders x ON x.product_name = a.product_name JOIN orders y ON y.product_name = b.product_name
GROUP BY a.product_name, b.product_name
