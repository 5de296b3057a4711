-- The units sold per category and day, against which a forecast is measured.
SELECT category, CAST(record_time AS DATE) AS sale_date, count(*) AS units
FROM sales JOIN listings USING (product_id)
GROUP BY ALL
