SELECT id, day, count(*) AS step_count, sum(length)::BIGINT AS observed_seconds,
       sqrt(sum(move * move) * 86400 / sum(length)) AS volatility
FROM (SELECT id, day, second - lag(second) OVER in_order AS length,
             ln(ticks / lag(ticks) OVER in_order) AS move
      FROM quotes WINDOW in_order AS (PARTITION BY id ORDER BY second))
WHERE length <= 600 GROUP BY id, day
