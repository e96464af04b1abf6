SELECT id, channel_name, ts, chat_type, nickname, msg, timezone('UTC', ts)::DATE AS utc_date FROM chat_messages
