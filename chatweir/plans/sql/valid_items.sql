-- The items that the collector keeps.
-- uses: frame_items
SELECT *,
       if(anonymous, '익명의 후원자', profile ->> '$.nickname') AS nickname,
       if(json_exists(item, '$.msg'), item ->> '$.msg', '') AS msg,
       if(anonymous, NULL, try_cast(profile ->> '$.verified' AS BOOLEAN)) AS verified,
       if(anonymous, NULL, try_cast(profile ->> '$.subscribed' AS BOOLEAN)) AS subscribed
FROM frame_items
WHERE anonymous OR (json_exists(item, '$.msg') AND (profile IS NOT NULL OR NOT json_exists(item, '$.profile')))
