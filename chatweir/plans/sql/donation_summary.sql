-- uses: local_chat
WITH senders AS (
    SELECT channel_name, nickname, chatter, count(*) AS messages, count(*) FILTER (chat_type = '후원') AS gifts,
           count(DISTINCT local_date) FILTER (chat_type = '후원') AS gift_dates
    FROM local_chat
    WHERE channel_name IS NOT NULL
    GROUP BY ALL
)
SELECT channel_name, sum(gifts)::BIGINT AS donation_count,
       sum(if(nickname = '익명의 후원자', gifts, 0))::BIGINT AS anonymous_count,
       count(chatter) FILTER (gifts > 0) AS donor_count,
       count(chatter) FILTER (gift_dates > 1) AS returning_donor_count,
       sum(gifts) / sum(messages) AS donation_share
FROM senders
GROUP BY channel_name
