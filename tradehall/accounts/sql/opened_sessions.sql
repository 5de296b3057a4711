-- The session that each successful login attempt opens.
SELECT DISTINCT request_id, derived AS session_token, user_id, received_at AS session_start
FROM login_attempts JOIN users USING (user_login) JOIN derived_uuids USING (request_id)
WHERE verified AND kind = 'session'
