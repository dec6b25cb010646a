SELECT * EXCLUDE (_id) REPLACE (
    marketCapUsd::DOUBLE AS marketCapUsd, volumeUsd24Hr::DOUBLE AS volumeUsd24Hr,
    priceUsd::DOUBLE AS priceUsd, vwap24Hr::DOUBLE AS vwap24Hr,
    changePercent24Hr::DOUBLE / 100 AS changePercent24Hr)
FROM stored_quotes
