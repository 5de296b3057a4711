SELECT session_token, user_id, greatest(session_end, logout) AS session_end, logouts
FROM sessions JOIN latest_logouts USING (session_token)
