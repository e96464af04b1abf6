-- uses: frame_items
SELECT frame_id, item_pos, channel_id,
       format('[{}][{}] {} : {}', strftime(timezone('UTC', sent_at), '%Y-%m-%d %H:%M:%S'), chat_type,
              if(anonymous, '익명의 후원자', coalesce(profile ->> '$.nickname', 'None')),
              coalesce(item ->> '$.msg', 'None')) AS log_line
FROM frame_items
WHERE json_exists(item, '$.uid') AND json_exists(item, '$.msg') AND sent_at IS NOT NULL
  AND (anonymous OR json_exists(profile, '$.nickname'))
