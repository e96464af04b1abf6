-- uses: local_chat
SELECT id, channel_name, local_time, nickname, msg, chat_type
FROM local_chat
WHERE local_date BETWEEN DATE '2025-03-17' AND DATE '2025-03-23' AND contains(lower(msg), 'a_b')
