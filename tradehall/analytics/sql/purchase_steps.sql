-- The weighted edges between products that a customer bought one after the other.
SELECT earlier, later, count(*) AS weight
FROM (
    SELECT lag(product_id) OVER (PARTITION BY customer_id ORDER BY record_time, sell_id) AS earlier, product_id AS later
    FROM sales
)
WHERE earlier <> later
GROUP BY ALL
