-- The records that make live Silver inventory equal the source.
WITH source AS (
    SELECT sku, warehouse_id, available_stock, reserved_stock FROM source_inventory
), silver AS (
    SELECT sku, warehouse_id, available_stock, reserved_stock FROM inventory_state WHERE is_deleted IS NOT TRUE
)
SELECT sku, op, warehouse_id, available_stock, reserved_stock,
       (SELECT coalesce(max(cdc_lsn), 0) + 1 FROM inventory_state) AS cdc_lsn
FROM (
    SELECT *, if(sku IN (SELECT sku FROM silver), 'u', 'c') AS op FROM (FROM source EXCEPT FROM silver)
    UNION ALL
    SELECT *, 'd' FROM silver ANTI JOIN source USING (sku)
)
