SELECT seller_id, CAST(record_time AS DATE) AS sale_date, count(*) AS units,
       sum(if(isfinite(price), price, 0)) AS revenue, max(record_time) AS last_sale
FROM sales
GROUP BY ALL
