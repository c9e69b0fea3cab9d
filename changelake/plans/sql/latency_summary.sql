-- Throughput and exact latency of the whole changelog.
WITH events AS (
    SELECT epoch_us(ingested_at) // 1000 AS at_ms, (at_ms - ts_ms)::DECIMAL(30, 6) AS latency FROM change_log
)
SELECT count(*) AS events_processed, (max(at_ms) - min(at_ms)) / 1000 AS total_time_sec,
       if(total_time_sec = 0, 0, events_processed / total_time_sec) AS throughput_eps,
       min(latency)::DOUBLE AS min_ms,
       sign(sum(latency)) * ((200 * abs(sum(latency::BIGINT)) + count(*)) // (2 * count(*))) / 100 AS mean_ms,
       round(quantile_cont(latency, 0.5), 2)::DOUBLE AS p50_ms,
       round(quantile_cont(latency, 0.95), 2)::DOUBLE AS p95_ms,
       round(quantile_cont(latency, 0.99), 2)::DOUBLE AS p99_ms,
       max(latency)::DOUBLE AS max_ms
FROM events
