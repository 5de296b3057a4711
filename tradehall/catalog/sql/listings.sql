-- The one catalog row that counts for each product id.
SELECT *
FROM products
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY created_at, product_name, product_description NULLS FIRST, category, price, seller_id, updated_at
) = 1
