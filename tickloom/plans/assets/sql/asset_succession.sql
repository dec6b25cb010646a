WITH described AS (
    FROM stored
    WHERE id IS NOT NULL AND timestamp IS NOT NULL AND priceUsd > 0
      AND symbol <> '' AND name <> '' AND supply > 0
    QUALIFY _id = max(_id) OVER (PARTITION BY id, timestamp)
),
events AS (
    SELECT *, false AS is_end FROM described
    QUALIFY timestamp = min(timestamp) OVER (PARTITION BY id)
    UNION ALL
    SELECT *, true FROM described QUALIFY timestamp = max(timestamp) OVER (PARTITION BY id)
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, name ORDER BY timestamp, is_end, id) AS place
    FROM events
)
SELECT retired.id AS old_id, fresh.id AS new_id, symbol, retired.timestamp AS last_seen,
       fresh.timestamp AS first_seen, fresh.priceUsd / retired.priceUsd AS price_ratio
FROM placed retired JOIN placed fresh USING (symbol, name)
WHERE fresh.place = retired.place + 1 AND retired.is_end AND NOT fresh.is_end
  AND fresh.timestamp <= retired.timestamp + INTERVAL 7 DAYS
  AND 20 * abs(fresh.supply - retired.supply) <= retired.supply
