SELECT request_id, status, user_id, user_role FROM open_sessions LEFT JOIN users USING (user_id)
