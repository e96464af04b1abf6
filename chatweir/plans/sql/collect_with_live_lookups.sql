-- uses: valid_items, looked_up_names
SELECT frame_id, item_pos, channel_id, lookup_id, channel_name,
       if(lookup_id IS NULL, NULL, greatest(received_at, fetched_at)) AS published_at, chat_type, nickname, msg
FROM valid_items LEFT JOIN looked_up_names USING (channel_id)
QUALIFY row_number() OVER (
    PARTITION BY frame_id, item_pos
    ORDER BY if(fetched_at <= received_at, (fetched_at, lookup_id), NULL) DESC NULLS LAST, fetched_at, lookup_id
) = 1
