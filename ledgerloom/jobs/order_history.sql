-- Every version of every order over staged and changed orders, valid until the next later one.
WITH versions AS (
  SELECT DISTINCT * FROM (SELECT * FROM order_detail UNION ALL SELECT * FROM order_changes) a
  WHERE order_id IS NOT NULL AND last_update IS NOT NULL
), ends AS (
  SELECT order_id, last_update, lead(last_update) OVER (PARTITION BY order_id ORDER BY last_update) AS valid_to
  FROM (SELECT DISTINCT order_id, last_update FROM versions) t
)
SELECT v.order_id, order_date, product_id, quantity, price, last_update, valid_to, valid_to IS NULL AS is_current
FROM versions v JOIN ends USING (order_id, last_update)
