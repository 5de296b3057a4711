WITH counts (table_name, rows_before, added) AS (
    SELECT 'users', count(*), (SELECT count(*) FROM default_accounts) FROM users
    UNION ALL SELECT 'sessions', count(*), 0 FROM sessions
    UNION ALL SELECT 'visits', count(DISTINCT visit_id), 0 FROM visits
    UNION ALL SELECT 'products', count(*), 0 FROM products
)
SELECT table_name, rows_before, rows_before + added AS rows_after_first, rows_before + added AS rows_after_second
FROM counts
