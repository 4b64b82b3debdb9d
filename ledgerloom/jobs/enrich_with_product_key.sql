-- Every order row with its product key; k listings give k rows.
SELECT o.*, p.product_key FROM order_detail o LEFT JOIN products p ON o.product_id = p.product_id
