-- uses: collected_messages, topic_records
WITH collected AS (
    SELECT channel_name, chat_type, nickname, msg FROM collected_messages
    WHERE received_at <= (SELECT max(published_at) FROM chat_topic)
), published AS (
    SELECT channel_name, chat_type, nickname, msg FROM topic_records
    WHERE published_at >= (SELECT min(received_at) FROM chat_frames)
), lost AS (FROM collected EXCEPT ALL FROM published)
SELECT channel_name, collected_count, coalesce(on_topic, 0) AS published_count, coalesce(missing, 0) AS lost_count,
       lost_count / collected_count AS loss_rate
FROM (SELECT channel_name, count(*) AS collected_count FROM collected GROUP BY ALL)
LEFT JOIN (SELECT channel_name, count(*) AS on_topic FROM published GROUP BY ALL) USING (channel_name)
LEFT JOIN (SELECT channel_name, count(*) AS missing FROM lost GROUP BY ALL) USING (channel_name)
