-- The orders changelog by operation.
SELECT op AS operation_type,
       coalesce(MAP {'c': 'INSERT', 'u': 'UPDATE', 'd': 'DELETE', 'r': 'SNAPSHOT_READ'}[op], 'UNKNOWN') AS operation_name,
       count(*) AS event_count, min(ingested_at) AS first_seen_at, max(ingested_at) AS latest_seen_at
FROM change_log
WHERE entity = 'orders'
GROUP BY op
