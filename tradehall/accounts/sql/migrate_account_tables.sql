WITH admitted AS (
    SELECT user_id FROM users WHERE greatest(length(user_login), length(user_password), length(user_role)) <= 255
), offered (table_name, row_id, user_id) AS (
    SELECT 'users', CAST(user_id AS VARCHAR), user_id FROM users
    UNION ALL SELECT 'sessions', session_token, user_id FROM sessions
    UNION ALL SELECT 'visits', CAST(visit_id AS VARCHAR), user_id FROM visits
)
SELECT table_name, count(row_id) AS source_rows, count(row_id) - count(DISTINCT row_id) AS repeated_rows,
       count(DISTINCT row_id) FILTER (a.user_id IS NULL) AS refused_rows,
       count(DISTINCT row_id) FILTER (a.user_id IS NOT NULL) AS loaded_rows
FROM (VALUES ('users'), ('sessions'), ('visits')) all_tables (table_name)
LEFT JOIN offered o USING (table_name)
LEFT JOIN admitted a ON o.user_id = a.user_id
GROUP BY table_name
