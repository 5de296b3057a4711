SELECT DISTINCT request_id,
       CASE WHEN s.user_id IS NULL THEN 401 WHEN u.user_id IS NULL THEN 404 ELSE 200 END AS status,
       CASE WHEN coalesce(r.session_token, '') = '' THEN 'no_token'
            WHEN s.user_id IS NULL THEN 'no_session'
            WHEN u.user_id IS NULL THEN 'no_user'
            ELSE 'ok' END AS outcome,
       user_role
FROM session_requests r
LEFT JOIN sessions s ON nullif(r.session_token, '') = s.session_token
LEFT JOIN users u ON s.user_id = u.user_id
WHERE endpoint = 'get_user_role'
