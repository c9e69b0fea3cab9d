-- The keys whose changes came through more than one topic partition.
SELECT entity, row_key, count(DISTINCT (source_topic, partition_no)) AS partitions, count(*) AS events,
       count(*) - max(in_partition) AS events_off_main_partition
FROM (
    SELECT *, count(*) OVER (PARTITION BY entity, row_key, source_topic, partition_no) AS in_partition FROM change_log
)
GROUP BY entity, row_key
HAVING partitions > 1
