-- The sales that the archive lacks, each from its first valid record.
SELECT * EXCLUDE (topic_partition, topic_offset)
FROM valid_messages ANTI JOIN purchases USING (sell_id)
QUALIFY row_number() OVER (PARTITION BY sell_id ORDER BY record_time, topic_partition, topic_offset) = 1
