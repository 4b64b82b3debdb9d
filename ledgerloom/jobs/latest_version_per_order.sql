-- Newest last_update per order id over staged and changed orders.
SELECT order_id, max(last_update) AS max_last_update
FROM (SELECT * FROM order_detail UNION ALL SELECT * FROM order_changes) u
GROUP BY order_id
