SELECT * FROM submission_answers WHERE status = 200
UNION ALL BY NAME
SELECT request_id, status FROM submission_answers WHERE status <> 200
