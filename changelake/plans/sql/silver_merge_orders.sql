-- The stored orders after merging all changes as one folded batch, with what happened to each.
WITH records AS (
    SELECT * REPLACE (coalesce(op, 'u') AS op, coalesce(cdc_lsn, 0) AS cdc_lsn, coalesce(ts_ms, 0) AS ts_ms)
    FROM order_changes
    WHERE order_id IS NOT NULL
), folded AS (
    SELECT order_id, arg_max(COLUMNS(* EXCLUDE (order_id, change_id, batch_id)), (cdc_lsn, ts_ms, change_id))
    FROM records
    GROUP BY order_id
), written AS (
    SELECT f.*, f.op = 'd' AS is_deleted,
           CASE WHEN s.order_id IS NULL THEN 'inserted' WHEN f.op = 'd' THEN 'deleted' ELSE 'updated' END AS action
    FROM folded f LEFT JOIN order_state s USING (order_id)
    WHERE if(s.order_id IS NULL, f.op <> 'd', (f.cdc_lsn, f.ts_ms) >= (s.cdc_lsn, s.ts_ms))
)
FROM written
UNION ALL BY NAME
SELECT * EXCLUDE (last_synced_at) REPLACE (is_deleted IS TRUE AS is_deleted),
       if(order_id IN (SELECT order_id FROM folded), 'ignored', 'untouched') AS action
FROM order_state ANTI JOIN written USING (order_id)
