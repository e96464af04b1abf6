-- uses: collected_messages
SELECT frame_id, item_pos, channel_name, chat_type, nickname, msg, sent_at FROM collected_messages
