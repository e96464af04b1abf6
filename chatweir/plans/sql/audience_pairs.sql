-- Every pair of channels that share a chatter.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY channel_name) AS size
    FROM (SELECT DISTINCT channel_name, nickname FROM chat_messages WHERE nickname <> '익명의 후원자')
)
SELECT a.channel_name AS channel_a, b.channel_name AS channel_b, count(*) AS shared_count,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.nickname = b.nickname AND a.channel_name < b.channel_name
GROUP BY a.channel_name, b.channel_name, a.size, b.size
