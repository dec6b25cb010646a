SELECT id, make_timestamp(grid_second * 1000000) AS grid_time, timestamp AS quoted_at, priceUsd
FROM (SELECT *, unnest(range(ceil(second / 300)::BIGINT * 300, second + 3600, 300)) AS grid_second
      FROM quotes)
QUALIFY row_number() OVER (PARTITION BY id, grid_second ORDER BY timestamp DESC) = 1
