SELECT * FROM init_products_table
UNION ALL
SELECT product_id, product_name, product_description, category, price, seller_id,
       TIMESTAMP '2025-07-02', TIMESTAMP '2025-07-02'
FROM checked_documents
WHERE is_valid
