WITH lags AS (
    SELECT received_at::DATE AS day, epoch_ms(received_at) - millis AS lag_ms,
           millis < max(millis) OVER (ORDER BY message_id) AS overtaken
    FROM snapshots WHERE origin = 'topic' AND millis IS NOT NULL
)
SELECT day, count(*) AS messages,
       list(lag_ms ORDER BY lag_ms)[ceil(count(*) / 2)::BIGINT] AS median_lag_ms,
       list(lag_ms ORDER BY lag_ms)[ceil(95 * count(*) / 100)::BIGINT] AS p95_lag_ms,
       max(lag_ms) AS max_lag_ms, count(*) FILTER (overtaken) AS out_of_order
FROM lags GROUP BY day
