-- uses: topic_records
WITH messages AS (
    SELECT channel_name, ts, chat_type, nickname FROM chat_messages
    UNION ALL
    SELECT channel_name, ts, chat_type, nickname FROM topic_records
    WHERE ts > (SELECT coalesce(max(ts), '-infinity') FROM chat_messages)
)
SELECT channel_name, timezone('Asia/Seoul', ts)::DATE AS local_date, count(*) AS message_count,
       count(*) FILTER (chat_type = '후원') AS donation_count,
       count(DISTINCT nullif(nickname, '익명의 후원자')) AS chatter_count, max(ts) AS last_ts
FROM messages
WHERE channel_name IS NOT NULL AND ts IS NOT NULL
GROUP BY channel_name, local_date
