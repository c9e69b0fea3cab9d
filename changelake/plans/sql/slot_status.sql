-- The last reading of each replication slot.
WITH halves AS (
    SELECT DISTINCT text, regexp_extract(text, '^\s*([0-9A-Fa-f]{1,8})/([0-9A-Fa-f]{1,8})\s*$', ['high', 'low']) AS half
    FROM (SELECT unnest([restart_lsn, confirmed_flush_lsn, current_wal_lsn]) AS text FROM slot_samples)
), positions AS (
    SELECT text, try_cast(try_cast('0x' || half.high || lpad(half.low, 8, '0') AS UBIGINT) AS BIGINT) AS lsn
    FROM halves
    WHERE half.high <> '' AND lsn IS NOT NULL
), latest AS (
    FROM slot_samples QUALIFY row_number() OVER (PARTITION BY slot_name ORDER BY sampled_at DESC, sample_id DESC) = 1
)
SELECT slot_name, sampled_at, is_active IS TRUE AS is_active, head.lsn AS current_lsn, flushed.lsn AS flushed_lsn,
       head.lsn - flushed.lsn AS lag_bytes, head.lsn - kept.lsn AS retained_bytes,
       nullif(concat_ws(',', if(list_contains(published_tables, 'inventory'), NULL, 'inventory'),
                             if(list_contains(published_tables, 'orders'), NULL, 'orders')), '') AS missing_tables
FROM latest
LEFT JOIN positions head ON head.text = current_wal_lsn
LEFT JOIN positions flushed ON flushed.text = confirmed_flush_lsn
LEFT JOIN positions kept ON kept.text = restart_lsn
