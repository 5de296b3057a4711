WITH moments (user_id, active_on) AS (
    SELECT user_id, CAST(visit_time AS DATE) FROM visits
    UNION SELECT user_id, CAST(session_start AS DATE) FROM sessions
    UNION SELECT customer_id, CAST(record_time AS DATE) FROM purchases
), active AS (
    SELECT *, min(active_on) OVER (PARTITION BY user_id) AS first_on FROM moments
)
SELECT activity_date, count(DISTINCT user_id) FILTER (active_on = activity_date) AS active_1d,
       count(DISTINCT user_id) FILTER (active_on > activity_date - 7) AS active_7d,
       count(DISTINCT user_id) AS active_30d, count(*) FILTER (first_on = activity_date) AS first_time
FROM (SELECT DISTINCT active_on AS activity_date FROM active)
JOIN active ON active_on BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
