-- The identified entries of the deployed channel lists.
WITH lists AS (SELECT shard, try(json_extract(body, '$[*]')) AS entries FROM shard_files)
SELECT shard, shard_pos, entry ->> '$.channelId' AS channel_id, entry ->> '$.channelName' AS channel_name,
       (entry ->> '$.concurrentUserCount')::BIGINT AS viewer_count,
       (entry ->> '$.followerCount')::BIGINT AS follower_count
FROM (SELECT shard, unnest(range(len(entries)))::INT + 1 AS shard_pos, unnest(entries) AS entry FROM lists)
WHERE channel_id IS NOT NULL
