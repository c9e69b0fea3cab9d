-- The changelog by hour of the source's clock, entity and operation.
SELECT to_timestamp(floor(ts_ms / 3600000) * 3600) AS window_start, entity, op, count(*) AS event_count,
       count(*) FILTER (epoch_us(ingested_at) // 1000 - ts_ms > 60000) AS late_events,
       max(cdc_lsn) AS max_lsn, max(ingested_at) AS latest_seen_at
FROM change_log
GROUP BY ALL
