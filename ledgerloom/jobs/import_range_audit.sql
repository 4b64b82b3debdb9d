-- Rows of four equal ranges of last_update, and of those without one, before and after the import.
WITH bounds AS (
  SELECT min(epoch_us(last_update)) AS lo, max(epoch_us(last_update)) AS hi FROM order_detail
), starts AS (
  SELECT i, lo + CAST((i - 1) * CAST(hi - lo AS HUGEINT) // 4 AS BIGINT) AS start, hi FROM bounds, range(1, 5) t(i)
), ranges AS (
  SELECT i, start, coalesce(lead(start) OVER (ORDER BY i), hi) AS stop, i = 4 AS closed FROM starts
)
SELECT CAST(i AS INTEGER) AS range_no, make_timestamp(start) AS lower_bound, make_timestamp(stop) AS upper_bound,
       count(last_update) AS source_rows, count(last_update) AS staged_rows
FROM ranges LEFT JOIN order_detail
  ON epoch_us(last_update) >= start AND (epoch_us(last_update) < stop OR closed AND epoch_us(last_update) = stop)
GROUP BY ALL
UNION ALL
SELECT 0, NULL, NULL, count(*), count(*) FROM order_detail WHERE last_update IS NULL
