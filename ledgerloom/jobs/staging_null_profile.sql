-- NULLs per order column.
SELECT column_name, CAST(null_rows AS BIGINT) AS null_rows, CAST(total_rows AS BIGINT) AS total_rows FROM (
  SELECT 'order_id' AS column_name, count(*) - count(order_id) AS null_rows, count(*) AS total_rows FROM order_detail
  UNION ALL SELECT 'order_date', count(*) - count(order_date), count(*) FROM order_detail
  UNION ALL SELECT 'product_id', count(*) - count(product_id), count(*) FROM order_detail
  UNION ALL SELECT 'quantity', count(*) - count(quantity), count(*) FROM order_detail
  UNION ALL SELECT 'price', count(*) - count(price), count(*) FROM order_detail
  UNION ALL SELECT 'last_update', count(*) - count(last_update), count(*) FROM order_detail
) t
