-- The staged product dimension equals the source as a multiset.
SELECT * FROM products
