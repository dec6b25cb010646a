SELECT *, 'refill' AS ingestBy, TIMESTAMP '2025-04-07' AS ingestAt,
       'refill' AS refinedBy, TIMESTAMP '2025-04-07' AS refinedAt
FROM (FROM refined WHERE timestamp IS NOT NULL EXCEPT ALL SELECT * EXCLUDE (_id) FROM stored)
