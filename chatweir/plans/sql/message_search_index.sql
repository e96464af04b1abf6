-- uses: message_terms
SELECT channel_name, term, count(*) AS message_count,
       list(id ORDER BY ts DESC NULLS LAST, id DESC)[:100] AS newest_ids
FROM (SELECT DISTINCT * FROM message_terms WHERE channel_name IS NOT NULL)
GROUP BY channel_name, term
