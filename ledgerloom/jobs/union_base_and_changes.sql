-- Distinct rows over both tables, NULLs equal.
SELECT * FROM order_detail UNION SELECT * FROM order_changes
