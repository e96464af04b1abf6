WITH judged AS (
    SELECT channel_name, ts IS NULL AS no_ts,
           regexp_full_match(coalesce(nickname, ''), '[ \t\r\n]*') AS no_nickname,
           regexp_full_match(coalesce(msg, ''), '[ \t\r\n]*') AS no_msg,
           coalesce(chat_type, '') NOT IN ('채팅', '후원') AS bad_type
    FROM chat_messages
)
SELECT channel_name, count(*) AS message_count, count(*) FILTER (no_ts) AS no_ts_count,
       count(*) FILTER (no_nickname) AS no_nickname_count, count(*) FILTER (no_msg) AS no_msg_count,
       count(*) FILTER (bad_type) AS bad_type_count,
       count(*) FILTER (NOT (no_ts OR no_nickname OR no_msg OR bad_type)) / count(*) AS complete_share
FROM judged
GROUP BY channel_name
