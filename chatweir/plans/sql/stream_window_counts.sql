-- uses: topic_records
SELECT channel_name, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS message_count
FROM (SELECT channel_name, to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start FROM topic_records)
WHERE channel_name IS NOT NULL
GROUP BY channel_name, window_start
