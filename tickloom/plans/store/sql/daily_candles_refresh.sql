SELECT id, day, first(priceUsd ORDER BY timestamp) AS open_price, max(priceUsd) AS high_price,
       min(priceUsd) AS low_price, last(priceUsd ORDER BY timestamp) AS close_price,
       count(*) AS quotes
FROM quotes GROUP BY id, day
