SELECT product_id, seller_id, first_value(product_id) OVER offer AS original_id, count(*) OVER offer AS listings
FROM listings
WINDOW offer AS (
    PARTITION BY seller_id, lower(trim(product_name, ' ')), lower(trim(category, ' '))
    ORDER BY created_at, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY product_id <> original_id
