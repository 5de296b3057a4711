SELECT DISTINCT topic_partition, topic_offset, sell_id IS NOT NULL AS is_valid,
       sell_id, customer_id, product_id, price, seller_id, m.record_time
FROM purchase_messages m LEFT JOIN valid_messages USING (topic_partition, topic_offset)
