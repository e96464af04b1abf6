SELECT shard, channel_id, received_at AS silent_from,
       lead(received_at) OVER (PARTITION BY shard, channel_id ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT shard, channel_id, received_at FROM chat_frames)
QUALIFY coalesce(resumed_at, max(received_at) OVER ()) > received_at + INTERVAL 5 MINUTE
