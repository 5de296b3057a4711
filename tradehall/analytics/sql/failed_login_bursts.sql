WITH attempts AS (
    SELECT DISTINCT *, NOT (verified AND user_login IN (SELECT user_login FROM users)) AS failed
    FROM login_attempts
    WHERE user_login IS NOT NULL AND verified IS NOT NULL
), pressed AS (
    SELECT *, count(*) FILTER (failed) OVER (
        PARTITION BY user_login ORDER BY received_at RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW
    ) AS pressure
    FROM attempts
)
SELECT user_login, count(*) FILTER (failed) AS failures, max(pressure) AS peak_pressure,
       min(received_at) FILTER (pressure >= 5) AS first_alarm,
       count(*) FILTER (pressure >= 5 AND NOT failed) AS suspect_successes
FROM pressed
GROUP BY user_login
HAVING peak_pressure >= 5
