-- uses: valid_items, first_listings, channel_live_runs
WITH listed AS (
    SELECT channel_id, chat_type, uid, anonymous, date_trunc('minute', received_at) AS minute,
           (
               SELECT max(round_at) FROM first_listings live
               WHERE live.channel_id = item.channel_id
                 AND round_at <= received_at AND round_at > received_at - INTERVAL 2 HOUR
           ) AS round_at
    FROM valid_items item
), placed AS (
    SELECT *, count(*) OVER (PARTITION BY channel_id, first_round, minute) AS in_minute
    FROM listed JOIN channel_live_runs USING (channel_id)
    WHERE round_at BETWEEN first_round AND last_round
)
SELECT channel_id, first_round, last_round, live_title, peak_viewers, count(*) AS message_count,
       count(*) FILTER (chat_type = '후원') AS donation_count,
       count(DISTINCT uid) FILTER (NOT anonymous) AS chatter_count,
       first(minute ORDER BY in_minute DESC, minute) AS peak_minute, max(in_minute) AS peak_minute_count
FROM placed
GROUP BY ALL
