SELECT resolution, id, period_start, arg_min(priceUsd, timestamp) AS open_price,
       max(priceUsd) AS high_price, min(priceUsd) AS low_price,
       arg_max(priceUsd, timestamp) AS close_price, count(*) AS quotes
FROM (
    SELECT id, timestamp, priceUsd, time_bucket(INTERVAL 15 MINUTES, timestamp) AS quarter_hour,
           date_trunc('hour', timestamp) AS hour, day::TIMESTAMP AS day,
           date_trunc('week', timestamp)::TIMESTAMP AS week
    FROM quotes
) UNPIVOT (period_start FOR resolution IN (quarter_hour, hour, day, week))
GROUP BY ALL
