SELECT *, CASE WHEN id IS NULL OR timestamp IS NULL THEN 'unkeyed'
               WHEN timestamp >= (SELECT max(timestamp)::DATE - 6 FROM stored) THEN 'recent'
               ELSE 'hourly' END AS tier
FROM stored
QUALIFY tier <> 'hourly' OR 1 = row_number() OVER (
    PARTITION BY id, date_trunc('hour', timestamp) ORDER BY timestamp DESC, _id DESC)
