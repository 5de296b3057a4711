SELECT *
FROM listings
JOIN (SELECT product_id, count(*) AS catalog_rows FROM products GROUP BY ALL) USING (product_id)
JOIN (SELECT product_id, count(DISTINCT request_id) AS requests FROM purchase_requests GROUP BY ALL) USING (product_id)
