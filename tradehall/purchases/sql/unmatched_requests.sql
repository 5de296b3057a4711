SELECT product_id, count(*) AS requests, count(DISTINCT user_id) AS customers,
       min(received_at) AS first_seen, max(received_at) AS last_seen,
       lower(trim(product_id, ' ')) IN (SELECT product_id FROM products) AS near_match
FROM purchase_answers
WHERE status = 400
GROUP BY product_id
