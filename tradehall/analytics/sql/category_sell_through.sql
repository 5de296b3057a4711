WITH waits AS (
    SELECT product_id, min(epoch_us(record_time) - epoch_us(created_at)) / 3600e6 AS wait
    FROM listings JOIN purchases USING (product_id)
    WHERE record_time >= created_at
    GROUP BY product_id
)
SELECT category, count(*) AS listed, count(DISTINCT seller_id) AS sellers, count(wait) AS sold,
       sold / listed AS sold_share, median(wait) AS median_hours_to_sale
FROM listings LEFT JOIN waits USING (product_id)
GROUP BY category
