-- Every element of the chat and donation frames, with its profile if that is a valid object.
-- uses: parsed_frames
SELECT *,
       item ->> '$.uid' AS uid,
       coalesce((item ->> '$.uid') = 'anonymous', false) AS anonymous,
       CASE WHEN try(json_type(item ->> '$.profile')) = 'OBJECT' THEN item ->> '$.profile' END AS profile,
       timezone('UTC', epoch_ms(try_cast(item ->> '$.msgTime' AS BIGINT))) AS sent_at
FROM (
    SELECT frame_id, channel_id, shard, received_at,
           if(cmd = 93101, '채팅', '후원') AS chat_type,
           unnest(range(json_array_length(doc, '$.bdy')::BIGINT))::INT AS item_pos,
           unnest(json_extract(doc, '$.bdy[*]')) AS item
    FROM parsed_frames
    WHERE cmd IN (93101, 93102) AND bdy_type = 'ARRAY'
)
