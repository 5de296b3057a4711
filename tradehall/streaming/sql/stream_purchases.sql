SELECT * FROM resolve_purchases
