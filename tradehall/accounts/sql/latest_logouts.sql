-- Each token's latest logout call and its number of them.
SELECT session_token, max(received_at) AS logout, count(DISTINCT request_id) AS logouts
FROM session_requests
WHERE endpoint = 'logout' AND session_token <> ''
GROUP BY session_token
