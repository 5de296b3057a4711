WITH scanned AS (
    SELECT *, topic_offset - lag(topic_offset) OVER earlier - 1 AS skipped,
           epoch_us(max(record_time) OVER earlier) - epoch_us(record_time) AS delay
    FROM (SELECT topic_partition, topic_offset, record_time, count(*) AS copies FROM purchase_messages GROUP BY ALL)
    WINDOW earlier AS (PARTITION BY topic_partition ORDER BY topic_offset)
)
SELECT topic_partition, count(*) AS records, CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
       min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       last_offset - first_offset + 1 - records AS missing_offsets, count(*) FILTER (skipped > 0) AS gaps,
       count(*) FILTER (delay > 0) AS late_records, max(delay) // 1000 AS max_delay_ms
FROM scanned
GROUP BY topic_partition
