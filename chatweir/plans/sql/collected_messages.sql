-- The valid items of channels that have a name.
-- uses: valid_items, channel_names
SELECT * REPLACE (coalesce(sent_at, to_timestamp(0)) AS sent_at)
FROM valid_items JOIN channel_names USING (channel_id)
