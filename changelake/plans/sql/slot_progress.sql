-- Readings at which a slot's confirmed position moved.
WITH halves AS (
    SELECT DISTINCT text, regexp_extract(text, '^\s*([0-9A-Fa-f]{1,8})/([0-9A-Fa-f]{1,8})\s*$', ['high', 'low']) AS half
    FROM (SELECT unnest([restart_lsn, confirmed_flush_lsn, current_wal_lsn]) AS text FROM slot_samples)
), positions AS (
    SELECT text, try_cast(try_cast('0x' || half.high || lpad(half.low, 8, '0') AS UBIGINT) AS BIGINT) AS lsn
    FROM halves
    WHERE half.high <> '' AND lsn IS NOT NULL
)
SELECT sample_id, slot_name, sampled_at, lag(flushed.lsn) OVER slot AS previous_lsn, flushed.lsn AS flushed_lsn,
       flushed_lsn - previous_lsn AS advanced_bytes,
       epoch_us(sampled_at) // 1000 - epoch_us(lag(sampled_at) OVER slot) // 1000 AS elapsed_ms,
       head.lsn - flushed.lsn AS lag_bytes
FROM slot_samples
JOIN positions flushed ON flushed.text = confirmed_flush_lsn
LEFT JOIN positions head ON head.text = current_wal_lsn
WINDOW slot AS (PARTITION BY slot_name ORDER BY sampled_at, sample_id)
QUALIFY flushed_lsn <> previous_lsn
