WITH forms AS (
    SELECT 'users' AS table_name, user_id AS row_id, user_login, user_password, user_role FROM users
    UNION ALL
    SELECT 'registrations', request_id, user_login, user_password, user_role FROM registrations
), cells (table_name, row_id, column_name, cell) AS (
    SELECT table_name, row_id, unnest(['user_login', 'user_password', 'user_role']),
           unnest([user_login, user_password, user_role])
    FROM forms
    UNION ALL
    SELECT 'product_submissions', request_id, unnest(['product_name', 'product_description', 'category', 'price']),
           unnest([product_name, product_description, category, CAST(price AS VARCHAR)])
    FROM product_submissions
)
SELECT DISTINCT table_name, row_id, column_name, if(cell IS NULL, 'null', 'too_long') AS violation,
       CAST(length(cell) AS INTEGER) AS value_length
FROM cells
WHERE cell IS NULL OR (length(cell) > 255 AND table_name <> 'product_submissions')
