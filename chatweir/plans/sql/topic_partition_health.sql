-- uses: topic_records
WITH timed AS (
    SELECT *, (epoch_us(max(published_at) OVER so_far) - epoch_us(published_at)) // 1000 AS late_ms
    FROM topic_records
    WINDOW so_far AS (PARTITION BY topic_partition ORDER BY topic_offset)
)
SELECT topic_partition, count(*) AS record_count,
       max(topic_offset) - min(topic_offset) + 1 - count(*) AS missing_offsets,
       count(*) FILTER (NOT readable) AS unreadable_count, count(*) FILTER (late_ms > 5000) AS late_count,
       max(late_ms) AS max_late_ms
FROM timed
GROUP BY topic_partition
