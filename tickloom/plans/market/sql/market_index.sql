WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY day) AS day_no FROM closes),
steps AS (
    SELECT own.day, count(before.id) AS members,
           coalesce(sum(before.marketCapUsd * (own.ticks / before.ticks))
                    / sum(before.marketCapUsd), 1)
               AS growth
    FROM numbered own LEFT JOIN numbered before
      ON before.id = own.id AND before.day_no = own.day_no - 1 AND before.marketCapUsd > 0
    GROUP BY own.day
)
SELECT *, 1000 * product(growth) OVER (ORDER BY day) AS index_level FROM steps
