WITH steps AS (
    SELECT *, coalesce(ts > lag(ts) OVER same_text + INTERVAL 10 SECOND, true)::INT AS opens
    FROM chat_messages
    WHERE nickname <> '익명의 후원자' AND channel_name IS NOT NULL AND ts IS NOT NULL AND msg IS NOT NULL
    WINDOW same_text AS (PARTITION BY channel_name, nickname, msg ORDER BY ts)
)
SELECT channel_name, nickname, msg, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS message_count
FROM (SELECT *, sum(opens) OVER (PARTITION BY channel_name, nickname, msg ORDER BY ts) AS run FROM steps)
GROUP BY channel_name, nickname, msg, run
HAVING count(*) >= 3
