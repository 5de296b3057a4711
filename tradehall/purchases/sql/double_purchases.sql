SELECT sell_id, lag(sell_id) OVER orders AS previous_sell_id, customer_id, product_id, price,
       (epoch_us(record_time) - epoch_us(lag(record_time) OVER orders)) // 1000 AS gap_ms
FROM sales
WINDOW orders AS (PARTITION BY customer_id, product_id ORDER BY record_time, sell_id)
QUALIFY record_time <= lag(record_time) OVER orders + INTERVAL 10 SECOND
