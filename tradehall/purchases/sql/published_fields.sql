-- The fields of the message that each accepted request publishes.
SELECT customer_id, product_id, sell_id, price, seller_id FROM resolve_purchases WHERE status = 200
