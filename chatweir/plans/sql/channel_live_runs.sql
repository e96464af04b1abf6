-- uses: first_listings
WITH calendar AS (
    SELECT round_at, row_number() OVER (ORDER BY round_at) AS round_no FROM live_pages GROUP BY round_at
), numbered AS (
    SELECT *, round_no - row_number() OVER (PARTITION BY channel_id ORDER BY round_at) AS run
    FROM first_listings JOIN calendar USING (round_at)
)
SELECT channel_id, min(round_at) AS first_round, max(round_at) AS last_round, count(*)::INT AS round_count,
       max(viewer_count) AS peak_viewers, avg(viewer_count) AS mean_viewers,
       first(live_title ORDER BY round_at) AS live_title
FROM numbered
GROUP BY channel_id, run
