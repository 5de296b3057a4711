SELECT * FROM sessions
UNION ALL
SELECT session_token, user_id, session_start, NULL FROM opened_sessions
