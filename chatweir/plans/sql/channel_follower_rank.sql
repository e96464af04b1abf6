SELECT seq, row_number() OVER (ORDER BY followers DESC, seq) AS place, channel_id, channel_name,
       followers AS follower_count, followers >= 5000 AS eligible
FROM (SELECT *, coalesce(follower_count, 0) AS followers FROM channel_catalog)
