-- uses: topic_records
WITH published AS (
    SELECT channel_name, ts, chat_type, nickname, msg FROM topic_records
    WHERE ts <= (SELECT max(ts) FROM chat_messages)
), kept AS (
    SELECT channel_name, ts, chat_type, nickname, msg FROM chat_messages
    WHERE ts >= (SELECT min(ts) FROM topic_records)
), sides AS (
    SELECT channel_name, 'published' AS side FROM published
    UNION ALL SELECT channel_name, 'stored' FROM kept
    UNION ALL SELECT channel_name, 'lost' FROM (FROM published EXCEPT ALL FROM kept)
    UNION ALL SELECT channel_name, 'surplus' FROM (FROM kept EXCEPT ALL FROM published)
)
SELECT channel_name, count(*) FILTER (side = 'published') AS published_count,
       count(*) FILTER (side = 'stored') AS stored_count, count(*) FILTER (side = 'lost') AS lost_count,
       count(*) FILTER (side = 'surplus') AS surplus_count, lost_count / nullif(published_count, 0) AS loss_rate
FROM sides
GROUP BY channel_name
