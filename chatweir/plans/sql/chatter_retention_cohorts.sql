-- uses: local_chat
WITH visits AS (
    SELECT DISTINCT channel_name, chatter, date_trunc('week', local_date)::DATE AS monday
    FROM local_chat
    WHERE chatter IS NOT NULL AND channel_name IS NOT NULL AND ts IS NOT NULL
), members AS (
    SELECT channel_name, chatter, min(monday) AS cohort_week,
           count(*) OVER (PARTITION BY channel_name, min(monday)) AS cohort_size
    FROM visits
    GROUP BY channel_name, chatter
)
SELECT channel_name, cohort_week, ((monday - cohort_week) // 7)::INT AS week_offset, cohort_size,
       count(*) AS active_count, count(*) / cohort_size AS retained_share
FROM visits JOIN members USING (channel_name, chatter)
GROUP BY channel_name, cohort_week, week_offset, cohort_size
