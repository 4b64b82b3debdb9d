-- Sales per order date in a snapshot for 2025-12-31 before the changes and one for 2026-01-18 after them.
WITH before_rows AS (
  SELECT DISTINCT * FROM (SELECT * FROM order_detail) a
  WHERE order_id IS NOT NULL AND last_update IS NOT NULL
  QUALIFY last_update = max(last_update) OVER (PARTITION BY order_id)
), after_rows AS (
  SELECT DISTINCT * FROM (SELECT * FROM order_detail UNION ALL SELECT * FROM order_changes) a
  WHERE order_id IS NOT NULL AND last_update IS NOT NULL
  QUALIFY last_update = max(last_update) OVER (PARTITION BY order_id)
), snaps AS (
  SELECT DISTINCT 1 AS run, o.order_date, p.product_key, o.order_id, o.quantity, o.price
  FROM before_rows o LEFT JOIN products p ON o.product_id = p.product_id WHERE o.order_date <= DATE '2025-12-31'
  UNION ALL
  SELECT DISTINCT 2 AS run, o.order_date, p.product_key, o.order_id, o.quantity, o.price
  FROM after_rows o LEFT JOIN products p ON o.product_id = p.product_id WHERE o.order_date <= DATE '2026-01-18'
), totals AS (
  SELECT order_date,
         CAST(sum(COALESCE(quantity * price, 0)) FILTER (run = 1) AS DECIMAL(36,2)) AS first_sale,
         CAST(sum(COALESCE(quantity * price, 0)) FILTER (run = 2) AS DECIMAL(36,2)) AS second_sale
  FROM snaps GROUP BY order_date
)
SELECT *, CAST(COALESCE(second_sale, 0) - COALESCE(first_sale, 0) AS DECIMAL(36,2)) AS restated FROM totals
