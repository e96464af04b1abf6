-- uses: refresh_live_snapshot, latest_follower_counts
SELECT seq, channel_id, channel_name, viewer_count, follower_count, false AS is_new FROM channel_catalog
UNION ALL
SELECT (SELECT coalesce(max(seq), 0) FROM channel_catalog) + row_number() OVER (ORDER BY live.seq),
       channel_id, channel_name, viewer_count, coalesce(follower_count, 0), true
FROM refresh_live_snapshot live LEFT JOIN latest_follower_counts USING (channel_id)
WHERE NOT EXISTS (SELECT 1 FROM channel_catalog known WHERE known.channel_id IS NOT DISTINCT FROM live.channel_id)
