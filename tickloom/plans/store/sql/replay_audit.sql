WITH compared AS (
    SELECT *, id IS NOT NULL AND timestamp IS NOT NULL AS keyed,
           lag(amounts) OVER (PARTITION BY id, timestamp ORDER BY _id) AS previous
    FROM (SELECT *, [supply, maxSupply, marketCapUsd, volumeUsd24Hr, priceUsd, changePercent24Hr,
                     vwap24Hr] AS amounts
          FROM stored_quotes)
)
SELECT ingestBy, ingestAt,
       count(*) FILTER (keyed AND previous IS NULL) AS new_rows,
       count(*) FILTER (keyed AND previous = amounts) AS replayed_rows,
       count(*) FILTER (keyed AND previous <> amounts) AS corrected_rows,
       count(*) FILTER (NOT keyed) AS unkeyed_rows,
       min(timestamp) AS first_snapshot, max(timestamp) AS last_snapshot
FROM compared GROUP BY ingestBy, ingestAt
