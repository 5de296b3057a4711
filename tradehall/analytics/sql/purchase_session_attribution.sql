WITH logins AS (
    SELECT *
    FROM sessions
    WHERE session_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, session_start ORDER BY session_token) = 1
)
SELECT sell_id, customer_id, session_token,
       (epoch_us(record_time) - epoch_us(session_start)) // 1000000 AS seconds_since_login,
       if(session_token IS NULL, NULL, coalesce(session_end <= record_time, false)) AS after_logout
FROM sales ASOF LEFT JOIN logins ON customer_id = user_id AND record_time >= session_start
