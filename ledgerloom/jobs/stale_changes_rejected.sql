-- Changed rows older than their order's newest version over both tables.
WITH newest AS (
  SELECT order_id, max(last_update) AS newest_update
  FROM (SELECT * FROM order_detail UNION ALL SELECT * FROM order_changes) u
  WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT c.*, n.newest_update
FROM order_changes c JOIN newest n ON c.order_id = n.order_id
WHERE c.last_update < n.newest_update
