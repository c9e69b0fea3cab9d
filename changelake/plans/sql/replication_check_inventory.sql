-- The source's inventory against live Silver, key by key.
WITH compared AS (
    SELECT sku, s.sku IS NOT NULL AS in_source, t.sku IS NOT NULL AS in_silver,
           concat_ws(',',
               if(s.available_stock IS DISTINCT FROM t.available_stock, 'available_stock', NULL),
               if(s.reserved_stock IS DISTINCT FROM t.reserved_stock, 'reserved_stock', NULL),
               if(s.warehouse_id IS DISTINCT FROM t.warehouse_id, 'warehouse_id', NULL)
           ) AS differing
    FROM source_inventory s FULL JOIN (FROM inventory_state WHERE is_deleted IS NOT TRUE) t USING (sku)
)
SELECT sku,
       CASE WHEN NOT in_silver THEN 'missing' WHEN NOT in_source THEN 'extra'
            WHEN differing = '' THEN 'match' ELSE 'differs' END AS verdict,
       if(verdict = 'differs', differing, NULL) AS differing_columns
FROM compared
