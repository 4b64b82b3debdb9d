-- Unmatched order rows per product code.
SELECT o.product_id, count(*) AS order_rows, count(DISTINCT o.order_id) AS orders
FROM order_detail o
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.product_id)
GROUP BY o.product_id
