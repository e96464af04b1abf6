-- uses: local_chat
WITH daily AS (
    SELECT channel_name, local_date AS chat_date, count(*) AS n
    FROM local_chat
    WHERE channel_name IS NOT NULL
    GROUP BY ALL
), weekly AS (
    SELECT local_date, channel_name, sum(n)::BIGINT AS message_count
    FROM (SELECT DISTINCT chat_date AS local_date FROM daily)
    JOIN daily ON chat_date BETWEEN local_date - 6 AND local_date
    GROUP BY ALL
)
SELECT local_date,
       (row_number() OVER (PARTITION BY local_date ORDER BY message_count DESC, channel_name))::INT AS place,
       channel_name, message_count,
       message_count / sum(message_count) OVER (PARTITION BY local_date) AS message_share
FROM weekly
QUALIFY place <= 10
