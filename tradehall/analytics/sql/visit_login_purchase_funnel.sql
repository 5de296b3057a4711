WITH entries AS (
    SELECT user_id, min(visit_time) AS entered, entered + INTERVAL 24 HOUR AS closes
    FROM visits
    WHERE visit_time IS NOT NULL
    GROUP BY user_id, CAST(visit_time AS DATE)
), logins AS (
    SELECT *, (
        SELECT min(session_start) FROM sessions s
        WHERE s.user_id = e.user_id AND session_start BETWEEN entered AND closes
    ) AS login
    FROM entries e
), steps AS (
    SELECT *, EXISTS (
        SELECT 1 FROM purchases WHERE customer_id = user_id AND record_time BETWEEN login AND closes
    ) AS buys
    FROM logins
)
SELECT CAST(entered AS DATE) AS visit_date, count(*) AS visitors, count(login) AS logged_in,
       count(*) FILTER (buys) AS bought
FROM steps
GROUP BY visit_date
