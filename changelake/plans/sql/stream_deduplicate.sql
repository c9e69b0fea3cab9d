-- Every broker message once.
SELECT DISTINCT topic, partition_no, offset_no, broker_ts, msg_key, msg_value FROM cdc_messages
