-- Snapshot totals per order date for the 2025-06-30 run.
WITH snap AS (
  SELECT DISTINCT o.order_date, p.product_key, o.order_id, o.quantity, o.price
  FROM order_detail o LEFT JOIN products p ON o.product_id = p.product_id
  WHERE o.order_date <= DATE '2025-06-30'
), rows_ AS (
  SELECT order_date, DATE '2025-06-30' AS load_date,
         CAST(COALESCE(product_key, 0) AS BIGINT) AS product_key,
         CAST(COALESCE(order_id, 0) AS BIGINT) AS order_id,
         CAST(COALESCE(quantity, 0) AS INTEGER) AS quantity,
         CAST(COALESCE(price, 0) AS DECIMAL(20,2)) AS price,
         CAST(COALESCE(quantity * price, 0) AS DECIMAL(36,2)) AS amount
  FROM snap
)
SELECT order_date, load_date, CAST(sum(amount) AS DECIMAL(36,2)) AS totalsale
FROM rows_ GROUP BY order_date, load_date
