SELECT symbol, first(name) OVER in_order AS name, first(rank) OVER in_order AS rank,
       format(if(priceUsd > 1, '{:,.2f}', '{:,.5f}'), priceUsd) AS price_text,
       format('{:,.2f}%', changePercent24Hr / 100 * 100) AS change_text,
       format('{:,.2f}', supply) AS supply_text,
       format('{:,.2f}', maxSupply) AS max_supply_text,
       format('{:,.2f}', marketCapUsd) AS market_cap_text,
       format('{:,.2f}', volumeUsd24Hr) AS volume_text
FROM stored_floats
WHERE symbol IS NOT NULL AND day = (SELECT max(day) FROM stored_floats)
WINDOW in_order AS (PARTITION BY symbol ORDER BY row_order)
QUALIFY row_order = max(row_order) OVER (PARTITION BY symbol)
