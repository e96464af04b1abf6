-- uses: live_listing_history, looked_up_names
WITH RECURSIVE borne AS MATERIALIZED (
    FROM (
        SELECT channel_id, channel_name FROM channel_catalog
        UNION SELECT channel_id, channel_name FROM live_listing_history
        UNION SELECT channel_id, channel_name FROM looked_up_names
    )
    WHERE channel_id IS NOT NULL AND channel_name IS NOT NULL
), reach(channel_id, reached) AS (
    SELECT channel_id, channel_id FROM borne
    UNION
    SELECT reach.channel_id, b.channel_id
    FROM reach JOIN borne a ON a.channel_id = reached JOIN borne b ON b.channel_name = a.channel_name
)
SELECT reach.channel_id, min(reached) AS group_id, count(DISTINCT reached) AS id_count,
       count(DISTINCT channel_name) AS name_count
FROM reach JOIN borne ON borne.channel_id = reached
GROUP BY reach.channel_id
