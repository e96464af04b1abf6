-- uses: first_listings
WITH viewers AS (
    SELECT round_at, channel_name, coalesce(sum(viewer_count), 0)::BIGINT AS viewer_count
    FROM first_listings
    WHERE round_at <= (SELECT max(ts) FROM chat_messages)
      AND channel_name IN (SELECT channel_name FROM chat_messages)
    GROUP BY round_at, channel_name
)
SELECT viewers.*, count(id) AS message_count,
       CASE WHEN viewer_count > 0 THEN count(id) / viewer_count END AS messages_per_viewer
FROM viewers LEFT JOIN chat_messages chat
    ON chat.channel_name = viewers.channel_name AND ts >= round_at - INTERVAL 5 MINUTE AND ts < round_at
GROUP BY round_at, viewers.channel_name, viewer_count
