SELECT request_id, status, if(status = 200, user_id, NULL) AS customer_id, product_id,
       if(status = 200, derived, NULL) AS sell_id,
       if(status = 200, price, NULL) AS price, if(status = 200, seller_id, NULL) AS seller_id
FROM purchase_answers JOIN derived_uuids USING (request_id)
WHERE kind = 'sale'
