-- uses: list_entries
SELECT row_number() OVER (ORDER BY shard, shard_pos) AS seq, channel_id, channel_name, viewer_count, follower_count
FROM (FROM list_entries QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY shard, shard_pos) = 1)
