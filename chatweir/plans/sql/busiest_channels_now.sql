-- uses: local_chat
WITH counts AS (
    SELECT channel_name, count(*) FILTER (window_start = TIMESTAMPTZ '2025-03-30 12:20:00+00') AS message_count,
           count(*) FILTER (window_start = TIMESTAMPTZ '2025-03-30 12:15:00+00') AS previous_count
    FROM local_chat
    GROUP BY channel_name
)
SELECT (row_number() OVER (ORDER BY message_count DESC, channel_name))::INT AS place, *
FROM counts
WHERE channel_name IS NOT NULL AND message_count > 0
QUALIFY place <= 10
