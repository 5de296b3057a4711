SELECT * FROM products
UNION ALL
SELECT product_id, product_name, product_description, category, price, seller_id, received_at, received_at
FROM checked_documents
WHERE is_valid
