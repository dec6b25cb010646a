WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY id NULLS FIRST, message_id, element_no) AS place
    FROM deliveries WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
)
SELECT symbol, timestamp, count(*) AS stored_rows, avg(priceUsd) AS mean_price,
       first(name ORDER BY place) AS name, first(rank ORDER BY place) AS rank,
       last(priceUsd ORDER BY place) AS priceUsd, last(supply ORDER BY place) AS supply,
       last(marketCapUsd ORDER BY place) AS marketCapUsd
FROM ordered GROUP BY ALL
