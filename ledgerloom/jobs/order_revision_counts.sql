-- Versions per staged order.
SELECT order_id, count(*) AS n_rows, count(DISTINCT last_update) AS versions,
       min(last_update) AS first_update, max(last_update) AS last_update
FROM order_detail WHERE order_id IS NOT NULL GROUP BY order_id
