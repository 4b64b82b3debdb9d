-- Fact, summary and datamart totals per load day.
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
), summary AS (
  SELECT fs_key, order_date, load_time, CAST(sum(amount) AS DECIMAL(36,2)) AS totalsale
  FROM fact GROUP BY fs_key, order_date, load_time
), datamart AS (
  SELECT fs_key, load_time, CAST(sum(totalsale) AS DECIMAL(36,2)) AS mrpsales
  FROM summary GROUP BY fs_key, load_time
),
f AS (SELECT CAST(load_time AS DATE) AS load_day, CAST(sum(amount) AS DECIMAL(36,2)) AS t FROM fact GROUP BY 1),
s AS (SELECT CAST(load_time AS DATE) AS load_day, CAST(sum(totalsale) AS DECIMAL(36,2)) AS t FROM summary GROUP BY 1),
d AS (SELECT CAST(load_time AS DATE) AS load_day, CAST(sum(mrpsales) AS DECIMAL(36,2)) AS t FROM datamart GROUP BY 1)
SELECT f.load_day, f.t AS fact_total, s.t AS summary_total, d.t AS datamart_total,
       COALESCE(f.t = s.t AND s.t = d.t, false) AS agree
FROM f LEFT JOIN s ON f.load_day = s.load_day LEFT JOIN d ON f.load_day = d.load_day
