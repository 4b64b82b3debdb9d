-- Changed rows with 2026-01-10 <= last_update < 2026-01-11.
SELECT * FROM order_changes
WHERE last_update >= TIMESTAMP '2026-01-10 00:00:00' AND last_update < TIMESTAMP '2026-01-11 00:00:00'
