WITH RECURSIVE threshold AS (
    SELECT greatest(3, count(DISTINCT (customer_id, sale_date)) / 10000) AS least_baskets FROM basket_items
), held AS (
    SELECT customer_id, sale_date, [product_id] AS product_ids FROM basket_items
    UNION ALL
    SELECT customer_id, sale_date, list_append(product_ids, product_id)
    FROM held JOIN basket_items USING (customer_id, sale_date)
    WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= (SELECT least_baskets FROM threshold)
)
SELECT product_ids, CAST(len(product_ids) AS INTEGER) AS set_size, count(*) AS baskets
FROM held
WHERE len(product_ids) > 1
GROUP BY product_ids
