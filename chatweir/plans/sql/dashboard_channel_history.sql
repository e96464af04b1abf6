-- uses: local_chat
SELECT id, local_time, nickname, msg, chat_type FROM local_chat WHERE channel_name = '루믈레TV'
