SELECT user_login, eligible_requests, request_id, user_role, user_id FROM new_accounts
