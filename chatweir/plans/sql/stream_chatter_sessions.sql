-- uses: topic_records
WITH steps AS (
    SELECT *, coalesce(published_at > lag(published_at) OVER visitor + INTERVAL 10 MINUTE, true)::INT AS opens
    FROM topic_records
    WHERE nickname <> '익명의 후원자' AND channel_name IS NOT NULL
    WINDOW visitor AS (PARTITION BY channel_name, nickname ORDER BY published_at)
)
SELECT channel_name, nickname, min(published_at) AS first_at, max(published_at) AS last_at,
       count(*) AS message_count
FROM (SELECT *, sum(opens) OVER (PARTITION BY channel_name, nickname ORDER BY published_at) AS visit FROM steps)
GROUP BY channel_name, nickname, visit
