SELECT r.request_id, r.session_token, r.product_id, r.received_at, l.received_at AS logged_out_at
FROM (SELECT DISTINCT * FROM purchase_requests WHERE session_token <> '') r
ASOF JOIN (SELECT * FROM session_requests WHERE endpoint = 'logout') l
    ON r.session_token = l.session_token AND r.received_at > l.received_at
WHERE r.received_at <= l.received_at + INTERVAL 24 HOUR
