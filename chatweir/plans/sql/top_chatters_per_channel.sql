SELECT channel_name,
       (row_number() OVER (PARTITION BY channel_name ORDER BY count(*) DESC, nickname))::INT AS place,
       nickname, count(*) AS message_count, max(ts) AS last_ts
FROM chat_messages
WHERE channel_name IS NOT NULL AND nickname <> '익명의 후원자'
GROUP BY channel_name, nickname
QUALIFY place <= 10
