-- Source keys without a live Silver row.
WITH looked_up AS (
    SELECT 'orders' AS entity, order_id AS row_key, cdc_lsn, is_deleted
    FROM source_orders LEFT JOIN order_state USING (order_id)
    UNION ALL
    SELECT 'inventory', sku, cdc_lsn, is_deleted FROM source_inventory LEFT JOIN inventory_state USING (sku)
)
SELECT entity, row_key, if(is_deleted, 'tombstoned', 'never_arrived') AS cause, cdc_lsn AS tombstone_lsn
FROM looked_up
WHERE is_deleted OR cdc_lsn IS NULL
