-- The stored chat with its local times, its five-minute window, and the nickname if that is a person's.
SELECT *,
       timezone('Asia/Seoul', ts)::DATE AS local_date,
       strftime(timezone('Asia/Seoul', ts), '%Y-%m-%d %H:%M:%S') AS local_time,
       to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start,
       nullif(nickname, '익명의 후원자') AS chatter
FROM chat_messages
