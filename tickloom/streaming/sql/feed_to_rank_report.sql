SELECT (row_number() OVER (
           ORDER BY rank, id, name, priceUsd, changePercent24Hr, volumeUsd24Hr, vwap24Hr
       ))::INT AS position,
       rank, id, name, priceUsd::DOUBLE AS priceUsd, changePercent24Hr / 100 AS change_fraction,
       volumeUsd24Hr::DOUBLE AS volumeUsd24Hr, vwap24Hr::DOUBLE AS vwap24Hr
FROM (SELECT * FROM typed_elements WHERE origin = 'feed' QUALIFY timestamp = max(timestamp) OVER ())
QUALIFY position <= 100
