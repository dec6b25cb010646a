WITH labelled AS (
    SELECT * FROM stored
    WHERE id IS NOT NULL AND timestamp IS NOT NULL AND symbol IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, timestamp ORDER BY _id DESC) = 1
)
SELECT id, (row_number() OVER in_order)::INT AS version_no, symbol, name, explorer,
       min(timestamp) AS valid_from, lead(min(timestamp)) OVER in_order AS valid_to,
       count(*) AS snapshots
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp)
             - row_number() OVER (PARTITION BY id, symbol, name, explorer ORDER BY timestamp) AS run
      FROM labelled)
GROUP BY id, symbol, name, explorer, run
WINDOW in_order AS (PARTITION BY id ORDER BY min(timestamp))
