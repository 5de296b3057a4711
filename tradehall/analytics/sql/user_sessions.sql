SELECT user_id, user_login, user_role, session_token, session_start, session_end
FROM users LEFT JOIN sessions USING (user_id)
