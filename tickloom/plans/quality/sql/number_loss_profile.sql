WITH numbers AS (
    SELECT field, text, try_cast(text AS DECIMAL(38, 5)) AS amount, try_cast(text AS DOUBLE) AS size
    FROM (SELECT * FROM elements WHERE origin = 'topic')
    UNPIVOT INCLUDE NULLS (text FOR field IN (
        supply, maxSupply, marketCapUsd, volumeUsd24Hr, priceUsd, changePercent24Hr, vwap24Hr))
)
SELECT field,
       count(*) FILTER (text IS NULL) AS missing,
       count(*) FILTER (text IS NOT NULL AND amount IS NULL) AS unreadable,
       count(*) FILTER (amount = 0 AND size = 0) AS true_zero,
       count(*) FILTER (amount = 0 AND size <> 0) AS rounded_to_zero,
       count(*) FILTER (amount <> 0) AS kept
FROM numbers GROUP BY field
