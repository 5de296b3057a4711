WITH sent AS (
    SELECT *, min(received_at) OVER (PARTITION BY product_id) AS first_received
    FROM checked_documents
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY received_at DESC, document_id DESC) = 1
)
SELECT * FROM listings ANTI JOIN sent USING (product_id)
UNION ALL
SELECT product_id, s.product_name, s.product_description, s.category, s.price, s.seller_id,
       coalesce(p.created_at, s.first_received), s.received_at
FROM sent s LEFT JOIN listings p USING (product_id)
