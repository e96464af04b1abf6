SELECT 'chat_messages' AS table_name, count(*) AS row_count FROM chat_messages
UNION ALL SELECT 'chat_topic', count(*) FROM chat_topic
UNION ALL SELECT 'chat_frames', count(*) FROM chat_frames
UNION ALL SELECT 'channel_lookups', count(*) FROM channel_lookups
UNION ALL SELECT 'live_pages', count(*) FROM live_pages
UNION ALL SELECT 'follower_pages', count(*) FROM follower_pages
UNION ALL SELECT 'channel_catalog', count(*) FROM channel_catalog
UNION ALL SELECT 'shard_files', count(*) FROM shard_files
UNION ALL SELECT 'dashboard_requests', count(*) FROM dashboard_requests
UNION ALL SELECT 'mood_labels', count(*) FROM mood_labels
