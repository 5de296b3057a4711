SELECT * EXCLUDE (request_id, status) FROM submission_answers WHERE status = 200
