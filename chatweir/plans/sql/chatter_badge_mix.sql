-- uses: valid_items
SELECT channel_id,
       CASE WHEN anonymous THEN 'anonymous' WHEN subscribed THEN 'subscriber' WHEN verified THEN 'verified'
            ELSE 'plain' END AS sender_class,
       count(*) AS message_count, count(DISTINCT nullif(uid, 'anonymous')) AS chatter_count,
       count(*) / sum(count(*)) OVER (PARTITION BY channel_id) AS message_share
FROM valid_items
GROUP BY channel_id, sender_class
