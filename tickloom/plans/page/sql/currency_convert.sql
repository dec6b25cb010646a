SELECT symbol, timestamp, priceUsd, 2.5 * priceUsd AS usd_value
FROM stored_floats WHERE symbol IS NOT NULL
QUALIFY row_order = max(row_order) OVER (PARTITION BY symbol)
