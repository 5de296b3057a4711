SELECT DISTINCT request_id,
       CASE WHEN user_login IS NULL OR verified IS NULL THEN 422 WHEN user_id IS NULL THEN 400 ELSE 200 END AS status,
       session_token, user_id, session_start
FROM login_attempts LEFT JOIN opened_sessions USING (request_id)
