-- uses: collected_messages, live_listing_history
SELECT frame_id, chat.item_pos, chat.channel_id, chat.channel_name, chat_type, nickname, msg, sent_at,
       received_at, verified, subscribed, timezone('Asia/Seoul', round_at)::DATE AS live_date, live_title
FROM collected_messages chat LEFT JOIN live_listing_history live
    ON live.channel_id = chat.channel_id AND round_at <= received_at AND round_at > received_at - INTERVAL 2 HOUR
QUALIFY row_number() OVER (PARTITION BY frame_id, chat.item_pos ORDER BY round_at DESC, page_id, live.item_pos) = 1
