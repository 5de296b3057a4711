-- The recency, frequency and spending by which buyers are segmented.
SELECT customer_id, date_diff('day', max(record_time), (SELECT max(record_time) FROM purchases)) AS recency_days,
       count(*) AS units, sum(if(isfinite(price) AND price > 0, price, 0)) AS spent
FROM sales
GROUP BY customer_id
