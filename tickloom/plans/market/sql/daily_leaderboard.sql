WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY day ORDER BY marketCapUsd DESC, id))::INT AS position
    FROM closes WHERE marketCapUsd > 0
)
SELECT own.day, own.position, own.id, own.symbol, own.priceUsd, own.marketCapUsd,
       before.position AS previous_position
FROM ranked own LEFT JOIN ranked before ON before.id = own.id AND before.day = own.day - 1
WHERE own.position <= 100
