WITH favourites AS (
    SELECT customer_id, category AS favourite_category
    FROM sales JOIN listings USING (product_id)
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) = 1
)
SELECT customer_id, count(sell_id) AS units, sum(if(isfinite(price), price, 0)) AS spent,
       min(record_time) AS first_purchase, max(record_time) AS last_purchase, favourite_category
FROM (SELECT user_id AS customer_id FROM users WHERE user_role = 'customer')
LEFT JOIN sales USING (customer_id)
LEFT JOIN favourites USING (customer_id)
GROUP BY customer_id, favourite_category
