-- Each order's changes folded into one row, every column taking its last value that is not null.
WITH records AS (
    SELECT * REPLACE (coalesce(op, 'u') AS op, coalesce(cdc_lsn, 0) AS cdc_lsn, coalesce(ts_ms, 0) AS ts_ms)
    FROM order_changes
    WHERE order_id IS NOT NULL
), folded AS (
    SELECT order_id, arg_max(COLUMNS(* EXCLUDE (order_id, change_id, batch_id)), (cdc_lsn, ts_ms, change_id))
    FROM records
    GROUP BY order_id
)
SELECT *, false AS is_deleted FROM folded WHERE op <> 'd'
