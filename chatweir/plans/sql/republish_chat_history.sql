SELECT id, ts AS published_at,
       json_object('channelName', channel_name, 'chat_type', chat_type, 'nickname', nickname, 'msg', msg)::VARCHAR
           AS payload
FROM chat_messages
