-- Open orders of each item against its stock.
WITH demand AS (
    SELECT product_id AS sku, count(*) AS orders, sum(quantity) AS units
    FROM order_state
    WHERE is_deleted IS NOT TRUE AND product_id IS NOT NULL AND upper(status) IN ('PENDING', 'PROCESSING', 'CONFIRMED')
    GROUP BY ALL
), stock AS (
    SELECT *, true AS stocked FROM inventory_state WHERE is_deleted IS NOT TRUE
)
SELECT sku, coalesce(orders, 0) AS open_orders, coalesce(units, 0)::BIGINT AS open_units, available_stock, reserved_stock,
       CASE WHEN stocked IS NULL THEN 'NO_STOCK_ROW'
            WHEN open_units > coalesce(available_stock, 0)::BIGINT + coalesce(reserved_stock, 0) THEN 'SHORT'
            WHEN open_units > coalesce(reserved_stock, 0) THEN 'UNDER_RESERVED'
            ELSE 'COVERED' END AS coverage
FROM demand FULL JOIN stock USING (sku)
