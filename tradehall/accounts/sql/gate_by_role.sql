WITH requests AS (
    SELECT DISTINCT 'purchase' AS endpoint, ['customer'] AS roles, request_id, session_token FROM purchase_requests
    UNION ALL
    SELECT DISTINCT 'add_product', ['seller', 'admin'], request_id, session_token FROM product_submissions
)
SELECT endpoint, user_role,
       CASE WHEN s.user_id IS NULL THEN 401
            WHEN u.user_id IS NULL THEN 404
            WHEN list_contains(roles, user_role) THEN 200
            ELSE 403 END AS status,
       count(*) AS calls, count(DISTINCT s.user_id) AS accounts
FROM requests r
LEFT JOIN sessions s ON nullif(r.session_token, '') = s.session_token
LEFT JOIN users u ON s.user_id = u.user_id
GROUP BY ALL
