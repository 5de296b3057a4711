WITH lapsed AS (
    SELECT request_id, 401 AS status, product_id FROM purchase_answers WHERE received_at >= deadline AND status <> 422
)
SELECT * FROM resolve_purchases ANTI JOIN lapsed USING (request_id)
UNION ALL BY NAME
SELECT * FROM lapsed
