WITH timed AS (
    SELECT *, isodow(timezone('Asia/Seoul', ts)) AS iso_weekday, hour(timezone('Asia/Seoul', ts)) AS local_hour,
           count(*) OVER (PARTITION BY floor(epoch(ts) / 60)) AS in_minute
    FROM chat_messages
)
SELECT iso_weekday, local_hour, count(id) AS message_count, count(DISTINCT channel_name) AS channel_count,
       coalesce(max(in_minute), 0) AS peak_per_minute, coalesce(sum(strlen(msg)), 0)::BIGINT AS msg_bytes
FROM (SELECT (n // 24 + 1)::INT AS iso_weekday, (n % 24)::INT AS local_hour FROM range(168) week_hours(n))
LEFT JOIN timed USING (iso_weekday, local_hour)
GROUP BY iso_weekday, local_hour
