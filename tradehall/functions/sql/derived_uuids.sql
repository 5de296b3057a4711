-- The id that each request gives its sale, product or session.
-- A session's is an HMAC, here with the outer and inner pads of the key 'trial'.
WITH digests (kind, request_id, digest) AS (
    SELECT 'sale', request_id, sha1('sale:' || request_id) FROM purchase_requests
    UNION SELECT 'product', request_id, sha1('product:' || request_id) FROM product_submissions
    UNION SELECT 'session', request_id,
                 sha256(encode(rpad('(.5=0', 64, '\')) || unhex(sha256(rpad('BD_WZ', 64, '6') || 'session:' || request_id)))
          FROM login_attempts
)
SELECT kind, request_id,
       format('{}-{}-8{}-8{}-{}', digest[1:8], digest[10:13], digest[16:18], digest[21:23], digest[25:36]) AS derived
FROM digests
