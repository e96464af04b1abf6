-- uses: local_chat
WITH aimed AS (
    SELECT *, nullif(regexp_extract(msg, '^@([^ \t\r\n]+)', 1), '') AS target
    FROM local_chat
    WHERE channel_name IS NOT NULL AND ts IS NOT NULL
), judged AS (
    SELECT *, target IS DISTINCT FROM nickname AND EXISTS (
        SELECT 1 FROM chat_messages other
        WHERE other.channel_name = aimed.channel_name AND other.nickname = aimed.target
          AND other.ts BETWEEN aimed.ts - INTERVAL 300 SECOND AND aimed.ts
    ) AS reply
    FROM aimed
)
SELECT channel_name, local_date, count(*) AS message_count, count(target) AS mention_count,
       count(*) FILTER (reply) AS reply_count, reply_count / message_count AS reply_rate
FROM judged
GROUP BY channel_name, local_date
