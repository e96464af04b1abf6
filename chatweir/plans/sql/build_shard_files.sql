WITH RECURSIVE ranked AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY follower_count DESC, seq) AS turn
    FROM channel_catalog
    WHERE follower_count >= 5000
), loads_before(turn, loads) AS (
    SELECT 1::BIGINT, repeat([0::BIGINT], 10)
    UNION ALL
    SELECT turn + 1, [total + if(i = list_position(loads, list_min(loads)), follower_count, 0) FOR total, i IN loads]
    FROM loads_before JOIN ranked USING (turn)
)
SELECT seq, list_position(loads, list_min(loads)) - 1 AS shard,
       (row_number() OVER (PARTITION BY shard ORDER BY turn))::INT AS shard_pos,
       channel_id, channel_name, viewer_count, follower_count
FROM ranked JOIN loads_before USING (turn)
