WITH children (table_name, user_id, seen) AS (
    SELECT 'sessions', user_id, session_start FROM sessions
    UNION ALL
    SELECT 'visits', user_id, visit_time FROM (SELECT DISTINCT * FROM visits)
)
SELECT table_name, user_id, count(*) AS orphan_rows, min(seen) AS first_seen, max(seen) AS last_seen
FROM children ANTI JOIN users USING (user_id)
GROUP BY ALL
