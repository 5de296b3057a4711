-- Each submission with its status and the catalog row that it would become.
SELECT r.request_id,
       CASE WHEN r.product_name IS NULL OR r.product_description IS NULL OR r.category IS NULL
                 OR NOT coalesce(isfinite(TRY_CAST(r.price AS FLOAT)), false) THEN 422
            WHEN s.user_id IS NULL THEN 401
            WHEN u.user_id IS NULL THEN 404
            WHEN u.user_role NOT IN ('seller', 'admin') THEN 403
            ELSE 200 END AS status,
       d.derived AS product_id, r.product_name, r.product_description, r.category,
       CAST(TRY_CAST(r.price AS FLOAT) AS DOUBLE) AS price, s.user_id AS seller_id,
       r.received_at AS created_at, r.received_at AS updated_at
FROM (SELECT DISTINCT * FROM product_submissions) r
JOIN derived_uuids d ON r.request_id = d.request_id AND d.kind = 'product'
LEFT JOIN sessions s ON nullif(r.session_token, '') = s.session_token
LEFT JOIN users u ON s.user_id = u.user_id
