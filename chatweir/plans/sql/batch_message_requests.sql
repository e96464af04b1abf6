-- uses: local_chat
SELECT request_id, id, local_time, nickname, msg, chat_type
FROM dashboard_requests JOIN local_chat USING (channel_name)
WHERE tab = 'message' AND channel_name <> ''
  AND (coalesce(keyword, '') = '' OR lower(msg) LIKE '%' || lower(keyword) || '%' ESCAPE '\')
QUALIFY coalesce(keyword, '') = ''
     OR row_number() OVER (PARTITION BY request_id ORDER BY ts DESC NULLS LAST, id DESC) <= 100
