WITH points AS (
    SELECT symbol, timestamp, epoch(timestamp)::BIGINT AS second,
           sum((priceUsd * 100000)::HUGEINT) / count(*) AS mean_ticks
    FROM stored WHERE symbol IS NOT NULL AND timestamp IS NOT NULL GROUP BY symbol, timestamp
),
bucketed AS (
    SELECT *, (200 * (second - min(second) OVER whole)
               // (max(second) OVER whole - min(second) OVER whole + 1))::INT AS bucket
    FROM points WINDOW whole AS (PARTITION BY symbol)
)
SELECT symbol, timestamp, bucket, mean_ticks / 100000 AS priceUsd
FROM bucketed
QUALIFY 1 IN (row_number() OVER (PARTITION BY symbol, bucket ORDER BY second),
              row_number() OVER (PARTITION BY symbol, bucket ORDER BY second DESC),
              row_number() OVER (PARTITION BY symbol, bucket ORDER BY mean_ticks, second),
              row_number() OVER (PARTITION BY symbol, bucket ORDER BY mean_ticks DESC, second))
