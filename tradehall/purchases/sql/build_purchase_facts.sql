SELECT s.*, CAST(date_trunc('month', record_time) AS DATE) AS sale_month, product_name, category,
       buyer.user_login AS customer_login, seller.user_login AS seller_login
FROM sales s
LEFT JOIN listings p ON s.product_id = p.product_id
LEFT JOIN users buyer ON s.customer_id = buyer.user_id
LEFT JOIN users seller ON s.seller_id = seller.user_id
