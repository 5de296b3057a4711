-- The true numbers of buyers, which the stored summaries estimate.
WITH bought AS (
    SELECT seller_id, CAST(date_trunc('month', record_time) AS DATE) AS sale_month, customer_id FROM purchases
)
SELECT DISTINCT seller_id, sale_month,
       count(DISTINCT customer_id) OVER (PARTITION BY seller_id, sale_month) AS buyers,
       count(DISTINCT customer_id) OVER (PARTITION BY seller_id ORDER BY sale_month) AS buyers_to_date
FROM bought
