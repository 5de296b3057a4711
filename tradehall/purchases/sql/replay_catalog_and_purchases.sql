WITH earliest AS (
    SELECT *
    FROM ingest_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY created_at, price, seller_id) = 1
)
SELECT DISTINCT request_id,
       CASE WHEN created_at IS NULL THEN 'unknown'
            WHEN created_at > received_at THEN 'not_yet_listed'
            ELSE 'listed' END AS outcome,
       created_at AS listed_at, if(created_at <= received_at, price, NULL) AS price,
       if(created_at <= received_at, seller_id, NULL) AS seller_id
FROM purchase_requests LEFT JOIN earliest USING (product_id)
