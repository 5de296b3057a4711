-- Each product document with its decoded fields and whether it is valid.
WITH parsed AS (
    SELECT DISTINCT document_id, received_at, if(json_valid(payload), payload, 'null') AS body FROM product_documents
), typed AS (
    SELECT *, body ->> 'product_id' AS product_id, body ->> 'product_name' AS product_name,
           if(json_exists(body, '$.product_description'), (body ->> 'product_description'), '') AS product_description,
           body ->> 'category' AS category,
           CAST(TRY_CAST(TRY_CAST(body ->> 'price' AS DOUBLE) AS FLOAT) AS DOUBLE) AS price,
           TRY_CAST(regexp_extract(body ->> 'seller_id', '^\s*[+-]?\d+\s*$') AS BIGINT) AS seller_id
    FROM parsed
)
SELECT * EXCLUDE (body),
       product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
           AND coalesce(isfinite(price), false) AND seller_id IS NOT NULL AS is_valid
FROM typed
