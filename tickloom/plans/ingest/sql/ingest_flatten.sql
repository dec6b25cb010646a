SELECT * EXCLUDE (origin, message_id, received_at, millis, element_no), millis AS timestamp,
       'backfill' AS ingestBy, TIMESTAMP '2025-04-07' AS ingestAt
FROM elements WHERE origin = 'topic'
