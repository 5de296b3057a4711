-- Accepted requests and, without a request_id, the first valid message of each sale on the topic.
SELECT user_id AS customer_id, product_id, request_id, received_at AS happened_at
FROM purchase_answers
WHERE status = 200
UNION ALL
SELECT customer_id, product_id, NULL, record_time + INTERVAL 60 SECOND
FROM valid_messages
QUALIFY row_number() OVER (PARTITION BY sell_id ORDER BY record_time, customer_id, product_id) = 1
