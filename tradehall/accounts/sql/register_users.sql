SELECT DISTINCT request_id,
       CASE WHEN r.user_login IS NULL OR r.user_password IS NULL
                 OR coalesce(r.user_role, '') NOT IN ('admin', 'seller', 'customer') THEN 422
            WHEN r.user_role = 'admin' THEN 400
            WHEN a.user_id IS NULL THEN 500
            ELSE 200 END AS status,
       a.user_id, r.user_login, r.user_role
FROM registrations r LEFT JOIN new_accounts a USING (request_id)
