-- The default accounts that users lacks, with the ids that they get.
SELECT (SELECT coalesce(max(user_id), 0) FROM users) + row_number() OVER (ORDER BY user_login) AS user_id, *
FROM (VALUES ('a', 'customer'), ('b', 'seller')) defaults (user_login, user_role) ANTI JOIN users USING (user_login)
