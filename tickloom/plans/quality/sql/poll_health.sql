WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at, response_id) AS place FROM feed_responses
),
streaks AS (
    SELECT *, place - max(if(status_code < 400, place, 0)) OVER (ORDER BY place) AS streak
    FROM numbered
)
SELECT date_trunc('hour', fetched_at) AS hour_start,
       count(*) FILTER (status_code < 400) AS succeeded,
       count(*) FILTER (status_code = 429) AS throttled,
       count(*) FILTER (status_code >= 400 AND status_code <> 429) AS failed,
       count(*) FILTER (status_code IS NULL) AS unanswered,
       max(streak) AS worst_streak
FROM streaks GROUP BY hour_start
