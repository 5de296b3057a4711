SELECT * REPLACE (TIMESTAMP '2025-07-01' AS created_at, TIMESTAMP '2025-07-01' AS updated_at) FROM products
