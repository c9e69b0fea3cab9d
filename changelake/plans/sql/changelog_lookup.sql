-- The logged changes of one item in their order of arrival.
SELECT row_number() OVER (ORDER BY ingested_at, event_id) AS arrival_no,
       event_id, op, cdc_lsn, ts_ms, ingested_at, before_json, after_json
FROM change_log
WHERE entity = 'inventory' AND row_key = 'ART-WASHER-M8'
