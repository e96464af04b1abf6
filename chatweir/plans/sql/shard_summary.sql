-- uses: build_shard_files
SELECT shard, coalesce(sum(follower_count), 0)::BIGINT AS follower_total, count(seq) AS channel_count,
       max(channel_name) FILTER (shard_pos = 1) AS top_channel_name,
       max(follower_count) FILTER (shard_pos = 1) AS top_follower_count
FROM (SELECT unnest(range(10))::INT AS shard) LEFT JOIN build_shard_files USING (shard)
GROUP BY shard
ORDER BY shard
