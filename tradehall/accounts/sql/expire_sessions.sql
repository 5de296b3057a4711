SELECT * REPLACE (if(expired, session_start + INTERVAL 24 HOUR, session_end) AS session_end)
FROM (
    SELECT *, coalesce(session_end IS NULL AND session_start <= TIMESTAMP '2025-06-30', false) AS expired FROM sessions
)
