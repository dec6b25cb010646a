SELECT *, 'backfill' AS ingestBy, TIMESTAMP '2025-04-07' AS ingestAt,
       'backfill' AS refinedBy, TIMESTAMP '2025-04-07' AS refinedAt
FROM refined
