-- The successful name lookups, each once.
SELECT DISTINCT lookup_id, channel_id, fetched_at, try(body ->> '$.content.channelName') AS channel_name
FROM channel_lookups
WHERE http_status = 200 AND channel_name IS NOT NULL
