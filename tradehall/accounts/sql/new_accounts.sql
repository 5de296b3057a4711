-- The registrations that open an account, with the ids that they get.
WITH winners AS (
    SELECT *, count(*) OVER (PARTITION BY user_login) AS eligible_requests
    FROM (SELECT DISTINCT * FROM registrations) ANTI JOIN users USING (user_login)
    WHERE length(user_login) <= 255 AND length(user_password) <= 255 AND user_role IN ('seller', 'customer')
    QUALIFY row_number() OVER (PARTITION BY user_login ORDER BY received_at, request_id) = 1
)
SELECT *,
       (SELECT coalesce(max(user_id), 0) FROM users) + row_number() OVER (ORDER BY received_at, request_id) AS user_id
FROM winners
