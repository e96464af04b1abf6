-- uses: live_listing_history
SELECT round_at, count(page_id) AS listing_count, count(DISTINCT channel_id) AS channel_count,
       coalesce(sum(viewer_count), 0)::BIGINT AS total_viewers
FROM (SELECT DISTINCT round_at FROM live_pages) LEFT JOIN live_listing_history USING (round_at)
GROUP BY round_at
