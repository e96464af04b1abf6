-- uses: local_chat
SELECT nickname, channel_name, local_date, count(*) AS message_count,
       count(*) FILTER (chat_type = '후원') AS donation_count, min(ts) AS first_ts, max(ts) AS last_ts,
       list(id ORDER BY ts, id) AS message_ids
FROM local_chat
WHERE chatter IS NOT NULL AND channel_name IS NOT NULL AND ts IS NOT NULL
GROUP BY nickname, channel_name, local_date
