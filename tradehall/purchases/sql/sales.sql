-- Each archived sale once.
SELECT DISTINCT * FROM purchases
