-- Every frame, with its JSON if that is a valid object.
SELECT *, try_cast(doc ->> '$.cmd' AS BIGINT) AS cmd, json_type(doc, '$.bdy') AS bdy_type
FROM (SELECT *, CASE WHEN try(json_type(frame)) = 'OBJECT' THEN frame END AS doc FROM chat_frames)
