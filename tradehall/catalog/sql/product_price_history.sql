WITH changes AS (
    SELECT *
    FROM (SELECT product_id, created_at, min(price) AS price FROM products GROUP BY product_id, created_at)
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY created_at)
)
SELECT product_id, CAST(row_number() OVER timeline AS INTEGER) AS period_number, price,
       created_at AS valid_from, lead(created_at) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY product_id ORDER BY created_at)
