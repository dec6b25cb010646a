WITH kept AS (SELECT * EXCLUDE (_id) FROM stored),
sorted_out AS (
    SELECT timestamp, 'matched' AS kind FROM (FROM refined INTERSECT ALL FROM kept)
    UNION ALL SELECT timestamp, 'missing' FROM (FROM refined EXCEPT ALL FROM kept)
    UNION ALL SELECT timestamp, 'surplus' FROM (FROM kept EXCEPT ALL FROM refined)
)
SELECT timestamp::DATE AS day,
       count(*) FILTER (kind = 'matched') AS matched_rows,
       count(*) FILTER (kind = 'missing') AS missing_rows,
       count(*) FILTER (kind = 'surplus') AS surplus_rows
FROM sorted_out WHERE timestamp IS NOT NULL GROUP BY day
