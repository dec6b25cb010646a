SELECT symbol, timestamp, count(*) AS stored_rows, avg(priceUsd) AS priceUsd,
       avg(marketCapUsd) AS marketCapUsd
FROM stored_floats WHERE symbol IS NOT NULL GROUP BY symbol, timestamp
