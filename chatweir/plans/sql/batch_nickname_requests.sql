-- uses: local_chat
SELECT request_id, id, local_time, nickname, msg, chat_type
FROM dashboard_requests JOIN local_chat USING (channel_name)
WHERE tab = 'nickname' AND channel_name <> ''
  AND (coalesce(keyword, '') = '' OR lower(nickname) = lower(keyword))
