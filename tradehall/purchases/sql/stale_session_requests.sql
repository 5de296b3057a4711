SELECT request_id, user_id, received_at, deadline, if(deadline = session_end, 'ended', 'expired') AS reason
FROM purchase_answers
WHERE status = 200 AND received_at >= deadline
