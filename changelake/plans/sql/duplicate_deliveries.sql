-- Messages that the changelog holds more than once.
SELECT event_id, arg_min(entity, ingested_at) AS entity, arg_min(row_key, ingested_at) AS row_key,
       count(*) AS deliveries, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(DISTINCT partition_date) AS partition_dates
FROM change_log
GROUP BY event_id
HAVING count(*) > 1
