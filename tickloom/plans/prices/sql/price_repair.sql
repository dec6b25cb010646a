WITH holes AS (
    SELECT id, timestamp, epoch(timestamp) AS second
    FROM stored WHERE id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY id, timestamp HAVING max(priceUsd) <= 0
),
framed AS (
    SELECT holes.*,
           arg_max(near, near.second) FILTER (near.second < holes.second) AS earlier,
           arg_min(near, near.second) FILTER (near.second > holes.second) AS later
    FROM holes
    LEFT JOIN (SELECT id, timestamp, second, priceUsd::DOUBLE AS price FROM quotes) near
           ON near.id = holes.id AND abs(near.second - holes.second) <= 3600
    GROUP BY ALL
)
SELECT id, timestamp, earlier.timestamp AS quoted_before, later.timestamp AS quoted_after,
       coalesce((earlier.price * (later.second - second) + later.price * (second - earlier.second))
                / (later.second - earlier.second),
                earlier.price, later.price) AS estimate
FROM framed
