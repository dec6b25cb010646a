WITH pegged AS (
    SELECT id, timestamp, priceUsd, priceUsd BETWEEN 0.995 AND 1.005 AS on_peg,
           count(*) FILTER (on_peg) OVER in_order AS episode,
           lead(timestamp) OVER in_order AS next_time
    FROM quotes
    WINDOW in_order AS (PARTITION BY id ORDER BY timestamp), asset AS (PARTITION BY id)
    QUALIFY 10 * count(*) FILTER (on_peg) OVER asset >= 9 * count(*) OVER asset
)
SELECT id, min(timestamp) AS break_start, arg_max_null(next_time, timestamp) AS restored_at,
       count(*) AS quotes, min(priceUsd) AS low_price, max(priceUsd) AS high_price
FROM pegged WHERE NOT on_peg GROUP BY id, episode
