-- The source's orders against live Silver, key by key.
WITH compared AS (
    SELECT order_id, s.order_id IS NOT NULL AS in_source, t.order_id IS NOT NULL AS in_silver,
           concat_ws(',',
               if(s.customer_id IS DISTINCT FROM t.customer_id, 'customer_id', NULL),
               if(s.product_id IS DISTINCT FROM t.product_id, 'product_id', NULL),
               if(s.quantity IS DISTINCT FROM t.quantity, 'quantity', NULL),
               if(s.status IS DISTINCT FROM t.status, 'status', NULL),
               if(s.total_price IS DISTINCT FROM try_cast(t.total_price::VARCHAR AS DECIMAL(12, 2)), 'total_price', NULL)
           ) AS differing
    FROM source_orders s FULL JOIN (FROM order_state WHERE is_deleted IS NOT TRUE) t USING (order_id)
)
SELECT order_id,
       CASE WHEN NOT in_silver THEN 'missing' WHEN NOT in_source THEN 'extra'
            WHEN differing = '' THEN 'match' ELSE 'differs' END AS verdict,
       if(verdict = 'differs', differing, NULL) AS differing_columns
FROM compared
