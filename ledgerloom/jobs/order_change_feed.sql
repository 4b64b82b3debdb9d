-- Rows that appear in or disappear from the merged orders on each day from 2026-01-05 to 2026-01-18.
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-01-04', DATE '2026-01-19', INTERVAL 1 DAY) t(d)
), arrived AS (
  SELECT DISTINCT DATE '2026-01-04' AS day, * FROM order_detail
  UNION
  SELECT DISTINCT CAST(last_update AS DATE), * FROM order_changes
  WHERE last_update >= TIMESTAMP '2026-01-05 00:00:00' AND last_update < TIMESTAMP '2026-01-19 00:00:00'
), known AS (
  SELECT DISTINCT d.day, a.* EXCLUDE (day) FROM days d JOIN arrived a ON a.day <= d.day WHERE order_id IS NOT NULL AND last_update IS NOT NULL
), base AS (
  SELECT * FROM known QUALIFY last_update = max(last_update) OVER (PARTITION BY day, order_id)
), later AS (
  SELECT CAST(day + 1 AS DATE) AS day, * EXCLUDE (day) FROM base WHERE day < DATE '2026-01-18'
)
SELECT day AS load_day, 'added' AS change, * EXCLUDE (day) FROM (SELECT * FROM base WHERE day > DATE '2026-01-04' EXCEPT SELECT * FROM later)
UNION ALL
SELECT day, 'removed', * EXCLUDE (day) FROM (SELECT * FROM later EXCEPT SELECT * FROM base)
