-- uses: audience_pairs
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([channel_a, channel_b]) AS here, unnest([channel_b, channel_a]) AS there
    FROM audience_pairs
    WHERE shared_count >= 3 AND similarity >= 0.2
), reach(channel_name, reached) AS (
    SELECT channel_name, channel_name FROM chat_messages WHERE channel_name IS NOT NULL
    UNION
    SELECT channel_name, there FROM reach JOIN links ON here = reached
)
SELECT channel_name, min(reached) AS community, count(*) AS community_size FROM reach GROUP BY channel_name
