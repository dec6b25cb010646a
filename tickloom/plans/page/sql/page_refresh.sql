WITH refreshes(refresh_no, cutoff) AS (
    VALUES (1, TIMESTAMP '2025-03-12'), (2, '2025-03-22'), (3, 'infinity')
),
seen AS (
    SELECT refresh_no, floats.*, max(floats.timestamp) OVER (PARTITION BY refresh_no) AS newest
    FROM stored_floats floats JOIN stored_quotes USING (_id) JOIN refreshes ON ingestAt < cutoff
),
symbols AS (
    SELECT refresh_no, symbol, min(rank) AS best_rank,
           row_number() OVER (PARTITION BY refresh_no ORDER BY min(rank) NULLS LAST, symbol) AS place
    FROM stored_quotes JOIN refreshes ON ingestAt < cutoff
    WHERE symbol IS NOT NULL GROUP BY refresh_no, symbol
),
selection AS (
    FROM seen JOIN symbols USING (refresh_no, symbol) WHERE place = 1 AND day = newest::DATE
),
series AS (
    SELECT refresh_no, row_number() OVER (PARTITION BY refresh_no ORDER BY timestamp) AS place,
           symbol, timestamp, avg(priceUsd) AS price, avg(marketCapUsd) AS market_cap
    FROM selection GROUP BY refresh_no, symbol, timestamp
)
SELECT refresh_no, 'symbols' AS part, place AS position, symbol AS label,
       NULL::TIMESTAMP AS timestamp, best_rank::DOUBLE AS value
FROM symbols
UNION ALL
SELECT refresh_no, 'ranking', row_number() OVER (
           PARTITION BY refresh_no ORDER BY rank NULLS LAST, id NULLS LAST, _id) AS place,
       name, NULL, priceUsd
FROM seen WHERE timestamp = newest QUALIFY place <= 100
UNION ALL SELECT refresh_no, 'price', place, symbol, timestamp, price FROM series
UNION ALL SELECT refresh_no, 'market_cap', place, symbol, timestamp, market_cap FROM series
UNION ALL
SELECT refresh_no, 'header', 1, first(name ORDER BY row_order), NULL,
       last(priceUsd ORDER BY row_order)
FROM selection GROUP BY refresh_no
