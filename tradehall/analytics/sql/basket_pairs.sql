-- Every ordered pair of products that share a basket, with the baskets holding each and both.
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS holding FROM basket_items)
SELECT a.product_id, b.product_id AS other_product_id, a.holding, b.holding AS other_holding, count(*) AS baskets
FROM sized a JOIN sized b USING (customer_id, sale_date)
WHERE a.product_id <> b.product_id
GROUP BY ALL
