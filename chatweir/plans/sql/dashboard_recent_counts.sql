SELECT window_start, strftime(timezone('Asia/Seoul', window_start), '%m-%d %H:%M') AS window_label,
       count(id) AS message_count
FROM (SELECT TIMESTAMPTZ '2025-03-30 12:00:00+00' + to_minutes(5 * unnest(range(5))) AS window_start)
LEFT JOIN chat_messages
    ON channel_name = '루믈레TV' AND ts >= window_start AND ts < window_start + INTERVAL 5 MINUTE
GROUP BY window_start
ORDER BY window_start DESC
