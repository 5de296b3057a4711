SELECT CASE grouping(category, sale_date) WHEN 0 THEN 'day' WHEN 1 THEN 'category' ELSE 'all' END AS grain,
       category, sale_date, count(*) AS units, count(DISTINCT customer_id) AS buyers,
       coalesce(sum(price) FILTER (isfinite(price)), 0) AS revenue
FROM (SELECT s.*, category, CAST(record_time AS DATE) AS sale_date FROM sales s LEFT JOIN listings USING (product_id))
GROUP BY ROLLUP (category, sale_date)
