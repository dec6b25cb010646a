WITH spans AS (
    SELECT *, epoch(day + 1)::BIGINT AS midnight,
           least(lead(second) OVER (PARTITION BY id ORDER BY second), second + 300) AS ends
    FROM quotes
),
parts AS (
    SELECT id, day, ticks, least(ends, midnight) - second AS stood FROM spans
    UNION ALL
    SELECT id, day + 1, ticks, ends - midnight FROM spans WHERE ends > midnight
)
SELECT id, day, sum(stood)::BIGINT AS covered_seconds,
       sum(ticks * stood) / sum(stood) / 100000 AS weighted_price
FROM parts GROUP BY id, day
