WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT product_id, customer_id FROM purchases)
    QUALIFY buyers >= 3
)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_buyers,
       count(*) / (a.buyers + b.buyers - count(*)) AS similarity
FROM bought a JOIN bought b USING (customer_id)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING similarity >= 0.3
