WITH selection AS (
    SELECT * FROM stored_floats
    WHERE day = (SELECT max(day) FROM stored_floats)
      AND symbol = (SELECT symbol FROM stored WHERE symbol IS NOT NULL
                    ORDER BY rank NULLS LAST, symbol LIMIT 1)
),
header AS (
    SELECT symbol, first(name ORDER BY row_order) AS name, first(rank ORDER BY row_order) AS rank,
           last(priceUsd ORDER BY row_order) AS current_price,
           last(changePercent24Hr ORDER BY row_order) / 100 AS change_fraction
    FROM selection GROUP BY symbol
)
SELECT timestamp, header.*, avg(priceUsd) AS priceUsd, avg(marketCapUsd) AS marketCapUsd
FROM selection JOIN header USING (symbol) GROUP BY ALL
