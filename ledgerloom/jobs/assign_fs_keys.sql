-- Distinct raw fact tuples as of 2025-12-31 23:59:59 numbered by a global window.
WITH grain AS (
  SELECT DISTINCT o.order_date, o.last_update, p.product_key, o.order_id, o.quantity, o.price
  FROM order_detail o LEFT JOIN products p ON o.product_id = p.product_id
  WHERE o.last_update <= TIMESTAMP '2025-12-31 23:59:59'
), fact AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY order_date NULLS FIRST, last_update NULLS FIRST, product_key NULLS FIRST, order_id NULLS FIRST, quantity NULLS FIRST, price NULLS FIRST) AS BIGINT) AS fs_key,
         order_date,
         last_update AS load_time,
         CAST(COALESCE(product_key, 0) AS BIGINT) AS product_key,
         CAST(COALESCE(order_id, 0) AS BIGINT) AS order_id,
         CAST(COALESCE(quantity, 0) AS INTEGER) AS quantity,
         CAST(COALESCE(price, 0) AS DECIMAL(20,2)) AS price,
         CAST(COALESCE(quantity * price, 0) AS DECIMAL(36,2)) AS amount
  FROM grain
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY order_date NULLS FIRST, last_update NULLS FIRST, product_key NULLS FIRST, order_id NULLS FIRST, quantity NULLS FIRST, price NULLS FIRST) AS BIGINT) AS fs_key,
       order_date, last_update, product_key, order_id, quantity, price
FROM grain
