-- uses: live_listing_history
SELECT row_number() OVER (ORDER BY page_id, item_pos) AS seq, channel_id, channel_name, viewer_count
FROM live_listing_history
WHERE round_at = (SELECT max(round_at) FROM live_pages)
