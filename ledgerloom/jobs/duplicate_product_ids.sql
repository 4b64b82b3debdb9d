-- Product codes listed more than once.
SELECT product_id, count(*) AS product_rows, count(DISTINCT product_key) AS distinct_keys
FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
