-- uses: topic_records
SELECT topic_partition, topic_offset, channel_name, ts, chat_type, nickname, msg,
       timezone('UTC', ts)::DATE AS utc_date
FROM topic_records
