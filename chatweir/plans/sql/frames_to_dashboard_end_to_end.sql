-- uses: collected_messages
SELECT channel_name, window_start,
       strftime(timezone('Asia/Seoul', window_start), '%m-%d %H:%M') AS window_label,
       count(*) FILTER (stored - epoch(window_start) BETWEEN 0 AND 299) AS message_count
FROM (
    SELECT channel_name, floor((epoch_us(received_at) + 500000) / 1000000) AS stored,
           TIMESTAMPTZ '2025-03-31 12:00:00+00' + to_minutes(5 * unnest(range(5))) AS window_start
    FROM collected_messages
)
GROUP BY channel_name, window_start
