-- Runs of at least three readings in which a slot stood still while the log moved on.
WITH halves AS (
    SELECT DISTINCT text, regexp_extract(text, '^\s*([0-9A-Fa-f]{1,8})/([0-9A-Fa-f]{1,8})\s*$', ['high', 'low']) AS half
    FROM (SELECT unnest([restart_lsn, confirmed_flush_lsn, current_wal_lsn]) AS text FROM slot_samples)
), positions AS (
    SELECT text, try_cast(try_cast('0x' || half.high || lpad(half.low, 8, '0') AS UBIGINT) AS BIGINT) AS lsn
    FROM halves
    WHERE half.high <> '' AND lsn IS NOT NULL
), readings AS (
    SELECT slot_name, sample_id, sampled_at, flushed.lsn AS flushed_lsn, head.lsn AS head_lsn,
           lead(sampled_at) OVER slot AS next_at, row_number() OVER slot AS number,
           number - row_number() OVER (PARTITION BY slot_name, flushed.lsn ORDER BY sampled_at, sample_id) AS run
    FROM slot_samples
    JOIN positions flushed ON flushed.text = confirmed_flush_lsn
    JOIN positions head ON head.text = current_wal_lsn
    WINDOW slot AS (PARTITION BY slot_name ORDER BY sampled_at, sample_id)
)
SELECT slot_name, arg_min(sample_id, number) AS first_sample_id, min(sampled_at) AS started_at,
       max(sampled_at) AS last_seen_at, arg_max_null(next_at, number) AS ended_at, flushed_lsn, count(*) AS samples,
       max(head_lsn) - flushed_lsn AS max_lag_bytes
FROM readings
GROUP BY slot_name, flushed_lsn, run
HAVING count(*) >= 3 AND arg_max(head_lsn, number) > arg_min(head_lsn, number)
