WITH sightings AS (
    SELECT DISTINCT id, timestamp, dense_rank() OVER (ORDER BY timestamp) AS snapshot_no
    FROM stored WHERE timestamp IS NOT NULL
)
SELECT id, lag(timestamp) OVER in_order AS gap_start, timestamp AS gap_end,
       date_diff('second', gap_start, gap_end) AS gap_seconds,
       snapshot_no - lag(snapshot_no) OVER in_order = 1 AS feed_silent
FROM sightings WHERE id IS NOT NULL
WINDOW in_order AS (PARTITION BY id ORDER BY timestamp)
QUALIFY gap_seconds > 600
