SELECT *, sum(revenue) OVER (PARTITION BY seller_id ORDER BY sale_month) AS revenue_to_date
FROM (
    SELECT seller_id, CAST(date_trunc('month', record_time) AS DATE) AS sale_month, count(*) AS units,
           count(DISTINCT customer_id) AS buyers, count(DISTINCT product_id) AS products_sold,
           sum(CAST(CAST(if(abs(price) < 1e15, price, 0) AS VARCHAR) AS DECIMAL(18, 2))) AS revenue
    FROM sales
    GROUP BY ALL
)
