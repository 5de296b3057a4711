SELECT * FROM products
UNION ALL
SELECT * REPLACE (coalesce(CAST(TRY_CAST(price AS FLOAT) AS DOUBLE), price * CAST('inf' AS DOUBLE)) AS price)
FROM init_products_table
