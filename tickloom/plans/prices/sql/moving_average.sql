SELECT id, timestamp, count(*) OVER past_day AS quotes, avg(priceUsd) OVER past_day AS mean_price,
       max(priceUsd) OVER past_day AS high_price, min(priceUsd) OVER past_day AS low_price
FROM quotes
WINDOW past_day AS (PARTITION BY id ORDER BY second RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW)
