-- uses: local_chat
SELECT request_id, window_start, strftime(timezone('Asia/Seoul', window_start), '%m-%d %H:%M') AS window_label,
       count(id) AS message_count
FROM (
    SELECT request_id, channel_name,
           to_timestamp((floor(epoch(requested_at) / 300) - unnest([1, 2, 3, 4, 5])) * 300) AS window_start
    FROM dashboard_requests
    WHERE tab = 'counts' AND channel_name <> ''
)
LEFT JOIN local_chat USING (channel_name, window_start)
GROUP BY request_id, window_start
