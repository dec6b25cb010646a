SELECT timestamp, count(*) AS stored_rows, count(DISTINCT id) AS assets,
       count(DISTINCT id) FILTER (copies > 1) AS repeated_assets,
       min(rank) AS min_rank, max(rank) AS max_rank,
       max(rank)::BIGINT - min(rank) + 1 - count(DISTINCT rank) AS missing_ranks,
       count(DISTINCT rank) FILTER (holders > 1) AS contested_ranks
FROM (SELECT *, count(*) OVER (PARTITION BY timestamp, id) AS copies,
             count(DISTINCT id) OVER (PARTITION BY timestamp, rank) AS holders
      FROM stored WHERE timestamp IS NOT NULL)
GROUP BY timestamp
