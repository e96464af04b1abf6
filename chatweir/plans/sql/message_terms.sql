-- Every occurrence of a term in the stored chat.
-- uses: local_chat
SELECT id, channel_name, ts, local_date, unnest(regexp_extract_all(lower(msg), '[^ \t\r\n]+')) AS term
FROM local_chat
