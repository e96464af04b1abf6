-- Each identified channel's first listing in each crawl round.
-- uses: live_listing_history
SELECT *
FROM live_listing_history
WHERE channel_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY round_at, channel_id ORDER BY page_id, item_pos) = 1
