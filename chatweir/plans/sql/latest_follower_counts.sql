WITH pages AS (
    SELECT page_id, fetched_at, try(json_extract(body, '$.content.data[*]')) AS entries
    FROM follower_pages
    WHERE http_status = 200
)
SELECT entry ->> '$.channelId' AS channel_id, (entry ->> '$.followerCount')::BIGINT AS follower_count, fetched_at
FROM (SELECT *, unnest(range(len(entries))) AS item_pos, unnest(entries) AS entry FROM pages)
WHERE channel_id IS NOT NULL AND follower_count IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at DESC, page_id DESC, item_pos DESC) = 1
