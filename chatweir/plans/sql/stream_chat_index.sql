-- uses: valid_items
SELECT channel_id, to_timestamp(floor(epoch(sent_at) / 10) * 10) AS window_start, count(*) AS chat_index,
       count(*) FILTER (chat_type = '후원') AS donation_count
FROM valid_items
WHERE sent_at IS NOT NULL
GROUP BY channel_id, window_start
