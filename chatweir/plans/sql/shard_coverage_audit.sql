-- uses: collector_channel_lists
WITH openings AS (
    SELECT channel_id, list(shard ORDER BY shard) AS opened FROM collector_channel_lists GROUP BY channel_id
), sizes AS (
    SELECT channel_id, max(coalesce(follower_count, 0)) AS follower_count FROM channel_catalog GROUP BY channel_id
)
SELECT channel_id, follower_count, coalesce(opened, []) AS shards,
       CASE WHEN opened IS NULL THEN 'missed' WHEN len(opened) > 1 THEN 'doubled'
            WHEN follower_count IS NULL THEN 'uncataloged' WHEN follower_count < 5000 THEN 'too_small'
            ELSE 'ok' END AS finding
FROM openings FULL JOIN sizes USING (channel_id)
WHERE channel_id IS NOT NULL AND (opened IS NOT NULL OR follower_count >= 5000)
