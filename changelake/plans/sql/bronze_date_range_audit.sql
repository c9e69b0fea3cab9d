-- One week of the changelog by entity, day and operation.
SELECT entity, partition_date, op, count(*) AS event_count, count(DISTINCT event_id) AS distinct_events,
       count(DISTINCT row_key) AS distinct_keys, min(ingested_at) AS first_seen_at, max(ingested_at) AS latest_seen_at
FROM change_log
WHERE entity IN ('orders', 'inventory') AND partition_date BETWEEN DATE '2025-03-10' AND DATE '2025-03-16'
GROUP BY ALL
