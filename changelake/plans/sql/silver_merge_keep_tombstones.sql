-- Per order, the whole row with the greatest position among the stored one and all changes.
SELECT * EXCLUDE (change_id, batch_id, last_synced_at)
FROM (
    SELECT * REPLACE (is_deleted IS TRUE AS is_deleted) FROM order_state
    UNION ALL BY NAME
    SELECT * REPLACE (coalesce(op, 'u') AS op, coalesce(cdc_lsn, 0) AS cdc_lsn, coalesce(ts_ms, 0) AS ts_ms),
           op IS NOT DISTINCT FROM 'd' AS is_deleted
    FROM order_changes
    WHERE order_id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY cdc_lsn DESC, ts_ms DESC, change_id DESC NULLS LAST) = 1
