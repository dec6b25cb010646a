SELECT symbol, list(DISTINCT id ORDER BY id) AS ids,
       count(DISTINCT timestamp) FILTER (holders > 1) AS shared_snapshots
FROM (SELECT *, count(DISTINCT id) OVER (PARTITION BY symbol, timestamp) AS holders
      FROM stored WHERE id IS NOT NULL AND symbol <> '')
GROUP BY symbol HAVING count(DISTINCT id) > 1
