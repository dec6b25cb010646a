SELECT symbol, first(name) OVER in_order AS name, first(rank) OVER in_order AS rank, timestamp,
       priceUsd, supply, maxSupply, marketCapUsd, volumeUsd24Hr,
       changePercent24Hr / 100 AS change_fraction
FROM stored_floats
WHERE symbol IS NOT NULL AND day BETWEEN '2025-03-20' AND '2025-03-27'
WINDOW in_order AS (PARTITION BY symbol ORDER BY row_order)
QUALIFY row_order = max(row_order) OVER (PARTITION BY symbol)
