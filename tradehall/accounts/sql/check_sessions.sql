SELECT DISTINCT request_id, if(user_id IS NULL, 401, 200) AS status, user_id
FROM session_requests r LEFT JOIN sessions s ON nullif(r.session_token, '') = s.session_token
WHERE endpoint = 'check_session'
