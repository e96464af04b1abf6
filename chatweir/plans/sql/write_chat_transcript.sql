-- uses: collected_messages
SELECT frame_id, item_pos,
       format('[{}][{}][{}] {} : {}', channel_name, strftime(timezone('UTC', sent_at), '%Y-%m-%d %H:%M:%S'),
              chat_type, coalesce(nickname, 'None'), coalesce(msg, 'None')) AS log_line
FROM collected_messages
