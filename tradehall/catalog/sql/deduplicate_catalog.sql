SELECT k.*, count(*) - 1 AS removed_rows, bool_or(p.price <> k.price OR p.seller_id <> k.seller_id) AS conflicting
FROM listings k JOIN products p USING (product_id)
GROUP BY ALL
