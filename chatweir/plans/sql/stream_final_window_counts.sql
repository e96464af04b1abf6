-- For a topic that is read in one batch, in which nothing can be late.
-- uses: stream_window_counts
SELECT *, 0::BIGINT AS late_count, window_end + INTERVAL 30 MINUTE <= max(window_start) OVER () AS is_final
FROM stream_window_counts
