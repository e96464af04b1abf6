-- uses: topic_records
SELECT window_end,
       (row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, channel_name))::INT AS place,
       channel_name, count(*) AS message_count
FROM (
    SELECT channel_name, to_timestamp((floor(epoch(published_at) / 60) + unnest([1, 2, 3, 4, 5])) * 60) AS window_end
    FROM topic_records
    WHERE channel_name IS NOT NULL
)
GROUP BY window_end, channel_name
QUALIFY place <= 10
