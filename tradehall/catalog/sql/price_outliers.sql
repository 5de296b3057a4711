WITH medians AS (
    SELECT category, list_sort(list(price))[(count(*) + 1) // 2] AS category_median
    FROM listings
    WHERE isfinite(price) AND price > 0
    GROUP BY category
)
SELECT product_id, category, seller_id, price, category_median,
       CASE WHEN NOT isfinite(price) THEN 'not_finite'
            WHEN price <= 0 THEN 'not_positive'
            WHEN price > 20 * category_median THEN 'high'
            WHEN 20 * price < category_median THEN 'low' END AS reason
FROM listings LEFT JOIN medians USING (category)
WHERE reason IS NOT NULL
