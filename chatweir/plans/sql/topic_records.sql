-- Every topic record, decoded.
SELECT topic_partition, topic_offset, published_at,
       to_timestamp(floor((epoch_us(published_at) + 500000) / 1000000)) AS ts,
       doc IS NOT NULL AS readable,
       doc ->> '$.channelName' AS channel_name,
       doc ->> '$.chat_type' AS chat_type,
       doc ->> '$.nickname' AS nickname,
       doc ->> '$.msg' AS msg
FROM (
    SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS doc
    FROM (SELECT *, try(decode(payload)) AS body FROM chat_topic)
)
