-- How far each entity's state is behind its changelog.
WITH state AS (
    SELECT 'orders' AS entity, order_id AS row_key, cdc_lsn, ts_ms FROM order_state
    UNION ALL
    SELECT 'inventory', sku, cdc_lsn, ts_ms FROM inventory_state
), changes AS (
    SELECT c.*, if(s.row_key IS NULL, c.op <> 'd', (c.cdc_lsn, c.ts_ms) > (s.cdc_lsn, s.ts_ms)) AS pending
    FROM change_log c LEFT JOIN state s USING (entity, row_key)
), logged AS (
    SELECT entity, max(cdc_lsn) FILTER (cdc_lsn > 0) AS head_lsn,
           count(DISTINCT row_key) FILTER (pending) AS keys, min(ingested_at) FILTER (pending) AS oldest_pending_at
    FROM changes GROUP BY entity
), applied AS (
    SELECT entity, max(cdc_lsn) FILTER (cdc_lsn > 0) AS applied_lsn FROM state GROUP BY entity
)
SELECT entity, applied.entity IS NOT NULL AS silver_exists, head_lsn, applied_lsn, head_lsn - applied_lsn AS lag_bytes,
       coalesce(keys, 0) AS pending_keys, oldest_pending_at
FROM (VALUES ('orders'), ('inventory')) entities(entity) LEFT JOIN logged USING (entity) LEFT JOIN applied USING (entity)
