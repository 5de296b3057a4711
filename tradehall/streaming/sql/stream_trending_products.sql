WITH counts AS (
    SELECT time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(back) AS window_start, product_id,
           count(DISTINCT request_id) AS requests
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM purchase_requests WHERE product_id IS NOT NULL)
    GROUP BY ALL
)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY requests DESC, product_id) AS INTEGER) AS place,
       product_id, requests
FROM counts
QUALIFY place <= 10
