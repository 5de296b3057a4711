SELECT category, first_value(category) OVER spellings AS merged_into, rows_before,
       CAST(if(row_number() OVER spellings = 1, sum(rows_before) OVER alike, 0) AS BIGINT) AS rows_after
FROM (SELECT category, count(*) AS rows_before FROM products GROUP BY category)
WINDOW alike AS (PARTITION BY lower(trim(category, ' '))),
       spellings AS (PARTITION BY lower(trim(category, ' ')) ORDER BY rows_before DESC, category)
