-- Rows staged two or more times.
SELECT order_id, order_date, product_id, quantity, price, last_update, count(*) AS copies
FROM order_detail GROUP BY ALL HAVING count(*) > 1
