-- uses: parsed_frames
SELECT channel_id,
       CASE WHEN doc IS NULL THEN 'unreadable' WHEN cmd = 93101 THEN 'chat' WHEN cmd = 93102 THEN 'donation'
            WHEN cmd = 0 THEN 'ping' ELSE 'other' END AS frame_kind,
       count(*) AS frame_count,
       sum(if(cmd IN (93101, 93102) AND bdy_type = 'ARRAY', json_array_length(doc, '$.bdy'), 0))::BIGINT
           AS item_count
FROM parsed_frames
GROUP BY ALL
