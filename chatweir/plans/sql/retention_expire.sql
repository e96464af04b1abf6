SELECT timezone('UTC', ts)::DATE AS utc_date,
       count(*) FILTER (ts < TIMESTAMPTZ '2025-03-16 12:27:30+00') AS removed_count,
       count(*) - removed_count AS kept_count
FROM chat_messages
GROUP BY utc_date
