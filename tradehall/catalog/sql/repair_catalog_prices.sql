WITH repaired AS (
    SELECT product_id, created_at, price AS stored_price,
           CAST(CAST(if(abs(price) < 1e15, price, NULL) AS VARCHAR) AS DECIMAL(18, 2)) AS cents
    FROM products
)
SELECT product_id, created_at, stored_price, cents AS price,
       CASE WHEN cents IS NULL THEN 'unusable'
            WHEN CAST(CAST(cents AS VARCHAR) AS DOUBLE) = stored_price THEN 'exact'
            ELSE 'rounded' END AS outcome
FROM repaired
