WITH findings AS (
    SELECT sell_id,
           unnest([
               if(p.product_id IS NULL, 'unknown_product', NULL),
               if(p.price <> s.price, 'price_differs', NULL),
               if(p.seller_id <> s.seller_id, 'seller_differs', NULL),
               if(buyer.user_id IS NULL, 'unknown_customer', NULL),
               if(buyer.user_role <> 'customer', 'not_a_customer', NULL),
               if(seller.user_id IS NULL, 'unknown_seller', NULL)
           ]) AS finding,
           s.product_id, customer_id
    FROM sales s
    LEFT JOIN listings p ON s.product_id = p.product_id
    LEFT JOIN users buyer ON s.customer_id = buyer.user_id
    LEFT JOIN users seller ON s.seller_id = seller.user_id
)
SELECT * FROM findings WHERE finding IS NOT NULL
