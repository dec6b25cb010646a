WITH signals AS (
    SELECT id, lookback, timestamp, ticks,
           CASE WHEN count(*) OVER earlier < lookback THEN NULL
                WHEN ticks > max(ticks) OVER earlier THEN true
                WHEN ticks < min(ticks) OVER earlier THEN false END AS buys
    FROM quotes, (VALUES (12), (48), (288)) AS settings(lookback)
    WINDOW earlier AS (PARTITION BY id, lookback ORDER BY timestamp
                       ROWS BETWEEN lookback PRECEDING AND 1 PRECEDING)
),
stakes AS (
    SELECT *, coalesce(last_value(buys IGNORE NULLS) OVER (
        PARTITION BY id, lookback ORDER BY timestamp
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS holds
    FROM signals
),
steps AS (
    SELECT *, lag(holds, 1, false) OVER history AS held, ticks / lag(ticks) OVER history AS step
    FROM stakes WINDOW history AS (PARTITION BY id, lookback ORDER BY timestamp)
)
SELECT id, lookback, count(*) FILTER (holds AND NOT held) AS purchases,
       product(if(held, step, 1)) AS growth,
       arg_max(ticks, timestamp) / arg_min(ticks, timestamp) AS hold_growth
FROM steps GROUP BY ALL
