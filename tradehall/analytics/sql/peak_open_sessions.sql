WITH spans AS (
    SELECT session_start AS opens, least(session_end, session_start + INTERVAL 24 HOUR) AS closes
    FROM sessions
    WHERE closes > opens
), changes (instant, step) AS (
    SELECT opens, 1 FROM spans
    UNION ALL SELECT closes, -1 FROM spans
    UNION ALL SELECT date_trunc('day', closes), 0 FROM spans
), levels AS (
    SELECT instant, count(*) FILTER (step = 1) AS logins, sum(sum(step)) OVER (ORDER BY instant) AS open_now
    FROM changes
    GROUP BY instant
)
SELECT CAST(instant AS DATE) AS session_date, CAST(sum(logins) AS BIGINT) AS opened,
       CAST(max(open_now) AS BIGINT) AS peak_open, first(instant ORDER BY open_now DESC, instant) AS peak_at
FROM levels
GROUP BY session_date
HAVING peak_open > 0
