WITH pages AS (
    SELECT page_id, round_at, try(json_extract(body, '$.content.data[*]')) AS listings
    FROM (SELECT DISTINCT * FROM live_pages WHERE http_status = 200)
)
SELECT page_id, item_pos, round_at,
       listing ->> '$.channelId' AS channel_id,
       listing ->> '$.channelName' AS channel_name,
       (listing ->> '$.concurrentUserCount')::BIGINT AS viewer_count,
       listing ->> '$.liveTitle' AS live_title
FROM (SELECT *, unnest(range(len(listings)))::INT AS item_pos, unnest(listings) AS listing FROM pages)
WHERE json_type(listing) = 'OBJECT'
