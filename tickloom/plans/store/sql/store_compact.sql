SELECT *, count(*) OVER same_quote AS copies
FROM stored_quotes
WINDOW same_quote AS (
    PARTITION BY id, rank, symbol, name, supply, maxSupply, marketCapUsd, volumeUsd24Hr, priceUsd,
                 changePercent24Hr, vwap24Hr, explorer, timestamp)
QUALIFY _id = min(_id) OVER same_quote
