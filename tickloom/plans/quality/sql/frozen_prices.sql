SELECT id, min(timestamp) AS run_start, max(timestamp) AS run_end, count(*) AS quotes, priceUsd,
       bool_or(is_latest) AS ongoing
FROM (SELECT *, timestamp = max(timestamp) OVER (PARTITION BY id) AS is_latest,
             row_number() OVER (PARTITION BY id ORDER BY timestamp)
             - row_number() OVER (PARTITION BY id, priceUsd ORDER BY timestamp) AS run
      FROM quotes)
GROUP BY id, priceUsd, run
HAVING count(*) >= 6 AND max(second) - min(second) >= 3600
