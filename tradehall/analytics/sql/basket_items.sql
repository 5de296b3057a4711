-- The products that each customer bought on each day.
SELECT DISTINCT customer_id, CAST(record_time AS DATE) AS sale_date, product_id FROM purchases
