-- uses: first_listings, latest_follower_counts
WITH RECURSIVE ranked AS MATERIALIZED (
    SELECT round_at, channel_id, follower_count,
           row_number() OVER (PARTITION BY round_at ORDER BY follower_count DESC, page_id, item_pos) AS turn
    FROM first_listings JOIN latest_follower_counts USING (channel_id)
    WHERE follower_count >= 5000
), loads_before(round_at, turn, loads) AS (
    SELECT DISTINCT round_at, 1::BIGINT, repeat([0::BIGINT], 10) FROM ranked
    UNION ALL
    SELECT round_at, turn + 1,
           [total + if(i = list_position(loads, list_min(loads)), follower_count, 0) FOR total, i IN loads]
    FROM loads_before JOIN ranked USING (round_at, turn)
)
SELECT round_at, channel_id, follower_count, list_position(loads, list_min(loads)) - 1 AS shard,
       (row_number() OVER (PARTITION BY round_at, shard ORDER BY turn))::INT AS shard_pos
FROM ranked JOIN loads_before USING (round_at, turn)
