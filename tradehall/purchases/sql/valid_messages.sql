-- The topic's valid records, decoded.
WITH parsed AS (SELECT DISTINCT *, if(json_valid(payload), payload, 'null') AS body FROM purchase_messages),
typed AS (
    SELECT topic_partition, topic_offset, body ->> 'sell_id' AS sell_id,
           TRY_CAST(body ->> 'customer_id' AS BIGINT) AS customer_id, body ->> 'product_id' AS product_id,
           TRY_CAST(body ->> 'price' AS DOUBLE) AS price, TRY_CAST(body ->> 'seller_id' AS BIGINT) AS seller_id,
           record_time
    FROM parsed
    WHERE json_type(body, '$.sell_id') = 'VARCHAR' AND json_type(body, '$.product_id') = 'VARCHAR'
      AND json_type(body, '$.customer_id') IN ('BIGINT', 'UBIGINT')
      AND json_type(body, '$.seller_id') IN ('BIGINT', 'UBIGINT')
      AND json_type(body, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
SELECT * FROM typed WHERE customer_id IS NOT NULL AND seller_id IS NOT NULL AND isfinite(price)
