-- uses: live_listing_history, latest_follower_counts
WITH stale AS (
    SELECT seq, channel_id, channel_name AS old_name, viewer_count AS old_viewers, follower_count AS old_followers
    FROM channel_catalog
    QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY seq) = 1
), listed AS (
    SELECT channel_id,
           last(channel_name ORDER BY round_at, page_id, item_pos) FILTER (channel_name IS NOT NULL) AS new_name,
           last(viewer_count ORDER BY round_at, page_id, item_pos) FILTER (viewer_count IS NOT NULL) AS new_viewers
    FROM live_listing_history
    GROUP BY channel_id
), merged AS (
    SELECT channel_id, seq, old_name, old_viewers, old_followers,
           coalesce(new_name, old_name) AS channel_name, coalesce(new_viewers, old_viewers) AS viewer_count,
           coalesce(follower_count, old_followers, 0) AS follower_count
    FROM stale FULL JOIN listed USING (channel_id) LEFT JOIN latest_follower_counts USING (channel_id)
)
SELECT channel_id, channel_name, viewer_count, follower_count,
       CASE WHEN seq IS NULL THEN 'inserted'
            WHEN channel_name IS NOT DISTINCT FROM old_name AND viewer_count IS NOT DISTINCT FROM old_viewers
                 AND follower_count = old_followers THEN 'unchanged'
            ELSE 'updated' END AS change_kind
FROM merged
WHERE channel_id IS NOT NULL
