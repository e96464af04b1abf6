-- uses: looked_up_names
WITH starts AS (
    SELECT *
    FROM looked_up_names
    QUALIFY channel_name IS DISTINCT FROM
            lag(channel_name) OVER (PARTITION BY channel_id ORDER BY fetched_at, lookup_id)
)
SELECT channel_id, (row_number() OVER runs)::INT AS version_no, channel_name,
       fetched_at AS valid_from, lead(fetched_at) OVER runs AS valid_to
FROM starts
WINDOW runs AS (PARTITION BY channel_id ORDER BY fetched_at, lookup_id)
