SELECT symbol, time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(back) AS window_start,
       count(*) AS deliveries, avg(priceUsd) AS mean_price
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM deliveries)
WHERE symbol IS NOT NULL AND received_at <= timestamp + INTERVAL 1 HOUR
GROUP BY symbol, window_start
