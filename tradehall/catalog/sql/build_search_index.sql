WITH occurrences AS (
    SELECT product_id, true AS in_name, lower(unnest(regexp_extract_all(product_name, '[\pL\pM\pN]+'))) AS word
    FROM listings
    UNION ALL
    SELECT product_id, false, lower(unnest(regexp_extract_all(product_description, '[\pL\pM\pN]+'))) FROM listings
)
SELECT word, product_id, count(*) FILTER (in_name) AS name_count, count(*) FILTER (NOT in_name) AS description_count,
       count(*) OVER (PARTITION BY word) AS word_products
FROM occurrences
GROUP BY word, product_id
