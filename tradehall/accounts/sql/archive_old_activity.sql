SELECT DISTINCT 'sessions' AS table_name, session_token AS row_key, user_id,
       session_start AS started_at, session_end AS ended_at,
       coalesce(session_end < TIMESTAMP '2025-04-01' OR session_start < TIMESTAMP '2025-03-31', false) AS archived
FROM sessions
UNION ALL
SELECT DISTINCT 'visits', CAST(visit_id AS VARCHAR), user_id, visit_time, NULL,
       coalesce(visit_time < TIMESTAMP '2025-04-01', false)
FROM visits
