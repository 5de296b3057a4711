SELECT *, requests / sum(requests) OVER (PARTITION BY hour_start) AS hour_share
FROM (
    SELECT date_trunc('hour', received_at) AS hour_start, status, count(*) AS requests,
           count(DISTINCT nullif(session_token, '')) AS tokens
    FROM purchase_answers
    GROUP BY ALL
)
