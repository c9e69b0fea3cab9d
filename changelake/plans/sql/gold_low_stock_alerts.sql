-- Live items that need reordering or are almost wholly reserved.
WITH items AS (
    SELECT *, available_stock::BIGINT - reserved_stock AS net_free_stock
    FROM inventory_state
    WHERE is_deleted IS NOT TRUE
)
SELECT sku, warehouse_id, available_stock, reserved_stock, net_free_stock,
       if(available_stock < 500, 'CRITICAL_REORDER', 'WARNING_HIGH_ALLOCATION') AS stock_status, last_restocked_at
FROM items
WHERE available_stock < 500 OR net_free_stock < 100
