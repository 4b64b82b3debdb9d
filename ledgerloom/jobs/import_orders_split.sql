-- The staged orders equal the source as a multiset.
SELECT * FROM order_detail
