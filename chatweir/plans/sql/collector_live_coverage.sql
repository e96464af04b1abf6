-- uses: collector_channel_lists, first_listings
WITH live AS (
    SELECT round_at, shard, channel_id, viewer_count,
           NOT EXISTS (
               FROM chat_frames frame
               WHERE frame.shard = opened.shard AND frame.channel_id = opened.channel_id
                 AND received_at >= round_at AND received_at < round_at + INTERVAL 1 HOUR
           ) AS unheard
    FROM (SELECT DISTINCT shard, channel_id FROM collector_channel_lists) opened JOIN first_listings USING (channel_id)
)
SELECT round_at, shard, count(channel_id) AS live_channels, coalesce(sum(viewer_count), 0)::BIGINT AS viewer_total,
       CASE WHEN round_at BETWEEN (SELECT min(received_at) FROM chat_frames) AND (SELECT max(received_at) FROM chat_frames)
            THEN coalesce(list(channel_id ORDER BY channel_id) FILTER (unheard), []) END AS unheard_ids
FROM (SELECT DISTINCT round_at, shard FROM live_pages, shard_files) LEFT JOIN live USING (round_at, shard)
GROUP BY round_at, shard
