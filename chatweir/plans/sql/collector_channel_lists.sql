-- uses: list_entries
SELECT shard, shard_pos, channel_id, channel_name, follower_count FROM list_entries WHERE shard_pos <= 100
