WITH accounts AS (
    SELECT user_login, user_id, user_role, NULL AS since FROM users
    UNION ALL
    SELECT user_login, user_id, user_role, received_at FROM new_accounts
), admitted AS (
    SELECT request_id, user_id, user_role, since IS NOT NULL AS new_account
    FROM (SELECT DISTINCT * FROM login_attempts) JOIN accounts USING (user_login)
    WHERE verified AND coalesce(since <= received_at, true)
)
SELECT DISTINCT request_id,
       CASE WHEN user_login IS NULL OR verified IS NULL THEN 422 WHEN user_id IS NULL THEN 400 ELSE 200 END AS status,
       user_id, user_role, new_account
FROM login_attempts LEFT JOIN admitted USING (request_id)
