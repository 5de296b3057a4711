WITH keyed (table_name, column_name, key_value, content) AS (
    SELECT 'users', 'user_id', CAST(user_id AS VARCHAR), to_json(users) FROM users
    UNION ALL SELECT 'users', 'user_login', user_login, to_json(users) FROM users
    UNION ALL SELECT 'sessions', 'session_token', session_token, to_json(sessions) FROM sessions
    UNION ALL SELECT 'visits', 'visit_id', CAST(visit_id AS VARCHAR), to_json(visits) FROM visits
    UNION ALL SELECT 'products', 'product_id', product_id, to_json(products) FROM products
)
SELECT table_name, column_name, key_value, count(*) AS copies, count(DISTINCT content) AS variants
FROM keyed
GROUP BY ALL
HAVING copies > 1
