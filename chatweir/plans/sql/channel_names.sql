-- uses: looked_up_names
SELECT channel_id, channel_name
FROM looked_up_names
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at DESC, lookup_id DESC) = 1
