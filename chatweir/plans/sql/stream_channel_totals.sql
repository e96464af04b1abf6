-- uses: topic_records
SELECT channel_name, count(*) OVER channel AS message_count,
       count(*) FILTER (chat_type = '후원') OVER channel AS donation_count,
       published_at AS last_at, nickname AS last_nickname, msg AS last_msg
FROM topic_records
WINDOW channel AS (PARTITION BY channel_name)
QUALIFY row_number() OVER (channel ORDER BY published_at DESC, topic_partition DESC, topic_offset DESC) = 1
