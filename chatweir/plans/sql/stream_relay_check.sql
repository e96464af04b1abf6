-- uses: collected_messages, topic_records
SELECT frame_id, item_pos, heard.channel_name, min(published_at) AS relayed_at, count(published_at) > 0 AS on_time
FROM collected_messages heard LEFT JOIN topic_records sent
    ON sent.channel_name = heard.channel_name AND sent.chat_type = heard.chat_type
   AND sent.nickname IS NOT DISTINCT FROM heard.nickname AND sent.msg IS NOT DISTINCT FROM heard.msg
   AND published_at BETWEEN received_at AND received_at + INTERVAL 5 SECOND
GROUP BY frame_id, item_pos, heard.channel_name
