-- uses: live_listing_history, latest_follower_counts
SELECT channel_id, round_at AS first_seen_at, channel_name, viewer_count,
       coalesce(follower_count, 0) AS follower_count
FROM (FROM live_listing_history ANTI JOIN channel_catalog USING (channel_id))
LEFT JOIN latest_follower_counts USING (channel_id)
WHERE channel_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY round_at, page_id, item_pos) = 1
