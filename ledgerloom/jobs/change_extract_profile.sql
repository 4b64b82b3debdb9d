-- Changed rows per change day and effect on the staged base.
WITH newest AS (
  SELECT order_id, max(last_update) AS base_newest FROM order_detail
  WHERE order_id IS NOT NULL GROUP BY order_id
), marked AS (
  SELECT c.*, n.base_newest, n.order_id IS NOT NULL AS known,
         EXISTS (SELECT 1 FROM order_detail o WHERE
           o.order_id IS NOT DISTINCT FROM c.order_id AND o.order_date IS NOT DISTINCT FROM c.order_date
           AND o.product_id IS NOT DISTINCT FROM c.product_id AND o.quantity IS NOT DISTINCT FROM c.quantity
           AND o.price IS NOT DISTINCT FROM c.price AND o.last_update IS NOT DISTINCT FROM c.last_update) AS is_copy
  FROM order_changes c LEFT JOIN newest n ON c.order_id = n.order_id
)
SELECT CAST(last_update AS DATE) AS change_day,
       CASE WHEN order_id IS NULL OR last_update IS NULL THEN 'unkeyed'
            WHEN NOT known THEN 'new_order'
            WHEN is_copy THEN 'redelivery'
            WHEN base_newest IS NOT NULL AND last_update < base_newest THEN 'stale'
            WHEN base_newest IS NOT NULL AND last_update = base_newest THEN 'tie'
            ELSE 'update' END AS kind,
       count(*) AS rows
FROM marked GROUP BY 1, 2
