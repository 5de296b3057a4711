SELECT *, min(user_id) OVER alike AS first_user_id, count(*) OVER alike AS accounts
FROM (SELECT user_id, user_login, lower(trim(user_login, ' ')) AS folded_login FROM users)
WINDOW alike AS (PARTITION BY folded_login)
QUALIFY accounts > 1
