-- uses: collector_channel_lists
WITH listed AS (
    SELECT shard, count(*) AS entries, sum(follower_count) AS followers FROM collector_channel_lists GROUP BY shard
), traffic AS (
    SELECT shard, count(DISTINCT channel_id) AS heard, count(*) AS frames, sum(strlen(frame)) AS bytes,
           max(in_minute) AS peak
    FROM (
        SELECT *, count(*) OVER (PARTITION BY shard, floor(epoch(received_at) / 60)) AS in_minute FROM chat_frames
    )
    GROUP BY shard
)
SELECT shard, coalesce(entries, 0) AS listed_channels, coalesce(followers, 0)::BIGINT AS follower_total,
       coalesce(heard, 0) AS heard_channels, coalesce(frames, 0) AS frame_count,
       coalesce(bytes, 0)::BIGINT AS frame_bytes, coalesce(peak, 0) AS peak_frames_per_minute
FROM (SELECT shard FROM shard_files UNION SELECT shard FROM chat_frames)
LEFT JOIN listed USING (shard) LEFT JOIN traffic USING (shard)
