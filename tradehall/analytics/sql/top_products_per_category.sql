SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY units DESC, product_id) AS INTEGER) AS place,
       product_id, product_name, units, units / sum(units) OVER (PARTITION BY category) AS unit_share
FROM listings JOIN (SELECT product_id, count(*) AS units FROM sales GROUP BY ALL) USING (product_id)
QUALIFY place <= 10
