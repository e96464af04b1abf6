WITH counts AS (
    SELECT channel_name, floor(epoch(ts) / 10)::BIGINT AS slot, count(*) AS message_count
    FROM chat_messages
    WHERE channel_name IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT channel_name, to_timestamp(slot * 10) AS window_start, message_count,
       coalesce(sum(message_count) OVER recent, 0) / 30 AS baseline
FROM counts
WINDOW recent AS (PARTITION BY channel_name ORDER BY slot RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY message_count >= 5 AND message_count >= 4 * baseline
