-- uses: valid_items
SELECT DISTINCT channel_id, uid, sent_at, chat_type, nickname, msg FROM valid_items WHERE sent_at IS NOT NULL
UNION ALL
SELECT channel_id, uid, sent_at, chat_type, nickname, msg FROM valid_items WHERE sent_at IS NULL
