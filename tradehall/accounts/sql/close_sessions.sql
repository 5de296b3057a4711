SELECT session_token, user_id, session_start, greatest(session_end, logout) AS session_end
FROM sessions LEFT JOIN latest_logouts USING (session_token)
