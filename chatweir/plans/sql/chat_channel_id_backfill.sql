-- uses: channel_name_history
SELECT id, chat.channel_name, ts, if(count(channel_id) = 1, min(channel_id), NULL) AS channel_id,
       count(channel_id)::INT AS candidate_count
FROM chat_messages chat LEFT JOIN channel_name_history periods
    ON periods.channel_name = chat.channel_name AND valid_from <= ts AND ts < coalesce(valid_to, 'infinity')
GROUP BY id, chat.channel_name, ts
