WITH RECURSIVE links AS (
    SELECT * FROM basket_pairs WHERE baskets >= 2 AND 20 * baskets >= holding + other_holding - baskets
), reached (product_id, group_id) AS (
    SELECT DISTINCT product_id, product_id FROM purchases
    UNION
    SELECT other_product_id, group_id FROM reached JOIN links USING (product_id) WHERE group_id < other_product_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT product_id, min(group_id) AS group_id FROM reached GROUP BY product_id)
