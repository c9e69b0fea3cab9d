-- What each day of the changelog keeps when only the first delivery of every message stays.
SELECT entity, partition_date, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
       rows_before - rows_after AS rows_removed,
       min(cdc_lsn) FILTER (kept) AS min_lsn, max(cdc_lsn) FILTER (kept) AS max_lsn
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1 AS kept FROM change_log)
GROUP BY entity, partition_date
