-- Violations of the source's constraints in live Silver rows and in incoming inserts.
WITH order_rows AS (
    SELECT 'order_state' AS table_name, * FROM order_state WHERE is_deleted IS NOT TRUE
    UNION ALL BY NAME
    SELECT 'order_changes' AS table_name, * FROM order_changes WHERE op = 'c'
), inventory_rows AS (
    SELECT 'inventory_state' AS table_name, * FROM inventory_state WHERE is_deleted IS NOT TRUE
    UNION ALL BY NAME
    SELECT 'inventory_changes' AS table_name, * FROM inventory_changes WHERE op = 'c'
), order_counts AS (
    SELECT table_name, count(copies) AS rows_checked,
           count(copies) - count(COLUMNS('^(order_id|customer_id|product_id|quantity|total_price|status)$')) AS 'not_null_\1',
           count(*) FILTER (quantity <= 0) AS range_quantity,
           count(*) FILTER (total_price < 0) AS range_total_price,
           count(*) FILTER (copies > 1) AS unique_key
    FROM (VALUES ('order_state'), ('order_changes')) names(table_name)
    LEFT JOIN (SELECT *, count(order_id) OVER (PARTITION BY table_name, order_id) AS copies FROM order_rows) USING (table_name)
    GROUP BY table_name
), inventory_counts AS (
    SELECT table_name, count(copies) AS rows_checked,
           count(copies) - count(COLUMNS('^(sku|warehouse_id|available_stock|reserved_stock)$')) AS 'not_null_\1',
           count(*) FILTER (available_stock < 0) AS range_available_stock,
           count(*) FILTER (reserved_stock < 0) AS range_reserved_stock,
           count(*) FILTER (copies > 1) AS unique_key
    FROM (VALUES ('inventory_state'), ('inventory_changes')) names(table_name)
    LEFT JOIN (SELECT *, count(sku) OVER (PARTITION BY table_name, sku) AS copies FROM inventory_rows) USING (table_name)
    GROUP BY table_name
)
SELECT table_name, rule, rows_checked, violations
FROM (
    UNPIVOT (FROM order_counts UNION ALL BY NAME FROM inventory_counts)
    ON COLUMNS(* EXCLUDE (table_name, rows_checked)) INTO NAME rule VALUE violations
)
