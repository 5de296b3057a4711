-- Each purchase request with its caller, its offer and its status.
SELECT r.*, s.user_id, least(s.session_end, s.session_start + INTERVAL 24 HOUR) AS deadline, s.session_end,
       p.price, p.seller_id,
       CASE WHEN r.product_id IS NULL THEN 422
            WHEN s.user_id IS NULL THEN 401
            WHEN u.user_id IS NULL THEN 404
            WHEN u.user_role <> 'customer' THEN 403
            WHEN p.product_id IS NULL THEN 400
            ELSE 200 END AS status
FROM (SELECT DISTINCT * FROM purchase_requests) r
LEFT JOIN sessions s ON nullif(r.session_token, '') = s.session_token
LEFT JOIN users u ON s.user_id = u.user_id
LEFT JOIN listings p ON r.product_id = p.product_id
