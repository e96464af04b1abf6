-- uses: topic_records
SELECT channel_name, ts, chat_type, nickname, msg FROM topic_records
EXCEPT ALL
SELECT channel_name, ts, chat_type, nickname, msg FROM chat_messages
