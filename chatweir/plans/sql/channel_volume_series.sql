-- uses: local_chat
WITH counts AS (
    SELECT channel_name, local_date, window_start, count(*) AS n
    FROM local_chat
    WHERE channel_name IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
), spine AS (
    SELECT channel_name, unnest(generate_series(min(window_start), max(window_start), INTERVAL 5 MINUTE)) AS start
    FROM counts
    GROUP BY channel_name, local_date
)
SELECT spine.channel_name, spine.start AS window_start, coalesce(here.n, 0) AS message_count,
       coalesce(here.n, 0) - coalesce(earlier.n, 0) AS count_change
FROM spine
LEFT JOIN counts here ON here.channel_name = spine.channel_name AND here.window_start = spine.start
LEFT JOIN counts earlier
    ON earlier.channel_name = spine.channel_name AND earlier.window_start = spine.start - INTERVAL 5 MINUTE
