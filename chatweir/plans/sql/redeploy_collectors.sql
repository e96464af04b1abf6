-- uses: collector_channel_lists
WITH RECURSIVE ranked AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY follower_count DESC, seq) AS turn
    FROM channel_catalog
    WHERE follower_count >= 5000
), collectors AS (
    SELECT shard, row_number() OVER (ORDER BY shard) AS number FROM shard_files
), loads_before(turn, loads) AS (
    SELECT 1::BIGINT, list(0::BIGINT) FROM collectors
    UNION ALL
    SELECT turn + 1, [total + if(i = list_position(loads, list_min(loads)), follower_count, 0) FOR total, i IN loads]
    FROM loads_before JOIN ranked USING (turn)
), openings AS (
    SELECT shard, channel_id, NULL::INT AS old_pos, row_number() OVER (PARTITION BY shard ORDER BY turn) AS new_pos
    FROM ranked JOIN loads_before USING (turn) JOIN collectors ON number = list_position(loads, list_min(loads))
    QUALIFY new_pos <= 100 AND channel_id IS NOT NULL
    UNION ALL
    SELECT shard, channel_id, shard_pos, NULL FROM collector_channel_lists
)
SELECT shard, channel_id, min(old_pos)::INT AS old_pos, min(new_pos)::INT AS new_pos,
       CASE WHEN count(old_pos) = 0 THEN 'open' WHEN count(new_pos) = 0 THEN 'close' ELSE 'keep' END AS change_kind
FROM openings
GROUP BY shard, channel_id
