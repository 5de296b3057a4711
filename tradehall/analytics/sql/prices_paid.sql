-- Each category's finite prices paid, in order, among which its quantiles lie.
SELECT category, list(s.price ORDER BY s.price) AS prices
FROM sales s JOIN listings USING (product_id)
WHERE isfinite(s.price)
GROUP BY category
