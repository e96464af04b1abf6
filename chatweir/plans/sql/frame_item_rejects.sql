-- uses: parsed_frames, frame_items
SELECT frame_id, -1 AS item_pos, channel_id, if(doc IS NULL, 'bad_frame', 'no_items') AS reason
FROM parsed_frames
WHERE doc IS NULL OR (cmd IN (93101, 93102) AND bdy_type IS DISTINCT FROM 'ARRAY')
UNION ALL
SELECT frame_id, item_pos, channel_id,
       CASE WHEN json_type(item) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN json_exists(item, '$.profile') AND profile IS NULL THEN 'bad_profile'
            WHEN NOT json_exists(item, '$.msg') THEN 'no_msg' END AS reason
FROM frame_items
WHERE NOT anonymous AND reason IS NOT NULL
