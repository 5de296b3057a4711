SELECT user_id, user_login, user_role, false AS added FROM users
UNION ALL
SELECT *, true FROM default_accounts
