WITH surrounded AS (
    SELECT *, list_sort(list(priceUsd) OVER (
        PARTITION BY id ORDER BY timestamp
        ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)) AS around
    FROM quotes
)
SELECT id, timestamp, priceUsd, twice_median / 2 AS neighbour_median
FROM (SELECT *, around[(len(around) + 1) // 2] + around[len(around) // 2 + 1] AS twice_median
      FROM surrounded WHERE len(around) >= 4)
WHERE 4 * priceUsd > 3 * twice_median OR twice_median > 3 * priceUsd
