WITH moments AS (
    SELECT id, timestamp, count(*) AS copies,
           timestamp - lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp)
               > INTERVAL 600 SECOND
               AS opens
    FROM deliveries WHERE id IS NOT NULL AND timestamp IS NOT NULL GROUP BY id, timestamp
)
SELECT id, min(timestamp) AS session_start, max(timestamp) AS last_seen,
       sum(copies)::BIGINT AS deliveries
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY timestamp) AS session_no
      FROM moments)
GROUP BY id, session_no
