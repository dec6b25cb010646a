WITH RECURSIVE members AS (
    SELECT day, id, marketCapUsd::DOUBLE AS cap FROM closes WHERE marketCapUsd > 0
    QUALIFY count(*) OVER (PARTITION BY day) > 10
),
passes(day, factor, pass) AS (
    SELECT day, 1 / sum(cap), 0 FROM members GROUP BY day
    UNION ALL
    SELECT day,
           (1 - 0.1 * count(*) FILTER (factor * cap > 0.1)) / sum(cap) FILTER (factor * cap <= 0.1),
           pass + 1
    FROM passes JOIN members USING (day) WHERE pass < 10 GROUP BY day, pass
)
SELECT day, id, least(0.1, factor * cap) AS weight
FROM members JOIN passes USING (day) WHERE pass = 10
