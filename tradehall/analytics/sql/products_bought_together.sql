SELECT product_id, other_product_id, baskets, baskets / holding AS confidence,
       confidence / (other_holding / (SELECT count(DISTINCT (customer_id, sale_date)) FROM basket_items)) AS lift
FROM basket_pairs
WHERE baskets >= 3
