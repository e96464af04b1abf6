-- uses: refresh_live_snapshot
WITH unseen AS (
    SELECT channel_id, row_number() OVER (ORDER BY min(seq)) AS turn
    FROM refresh_live_snapshot ANTI JOIN channel_catalog USING (channel_id)
    WHERE channel_id IS NOT NULL
    GROUP BY channel_id
)
SELECT (turn + 19) // 20 AS batch_no, list(channel_id ORDER BY turn) AS channel_ids FROM unseen GROUP BY batch_no
