-- Each account's counts of the activities by which it is scored.
WITH calls AS (SELECT * FROM purchase_answers)
SELECT user_id,
       (SELECT count(DISTINCT request_id) FROM login_attempts WHERE user_login = u.user_login AND verified) AS logins,
       (SELECT count(DISTINCT request_id) FROM login_attempts WHERE user_login = u.user_login AND NOT verified)
           AS failed_logins,
       (SELECT count(*) FROM sessions WHERE user_id = u.user_id) AS sessions,
       (SELECT count(DISTINCT visit_id) FROM visits WHERE user_id = u.user_id) AS visits,
       (SELECT count(DISTINCT date_trunc('hour', visit_time)) FROM visits WHERE user_id = u.user_id) AS hours_on_site,
       (SELECT count(*) FROM calls WHERE user_id = u.user_id) AS purchase_calls,
       (SELECT count(*) FROM calls WHERE user_id = u.user_id AND received_at >= deadline) AS stale_calls
FROM users u
