WITH objects AS (
    SELECT 'message' AS scope, received_at, text::JSON AS object FROM message_texts
    UNION ALL
    SELECT 'element', received_at, unnest(json_extract(text, '$.data[*]')) FROM message_texts
),
members AS (
    SELECT scope, received_at, unnest(json_keys(object)) AS field,
           unnest(json_type(object, '$.*')) AS kind
    FROM objects WHERE json_type(object) = 'OBJECT'
)
SELECT scope, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS occurrences, min(received_at) AS first_seen, max(received_at) AS last_seen,
       if(scope = 'message', field IN ('data', 'timestamp'),
          field IN ('id', 'rank', 'symbol', 'name', 'supply', 'maxSupply', 'marketCapUsd',
                    'volumeUsd24Hr', 'priceUsd', 'changePercent24Hr', 'vwap24Hr', 'explorer')
       ) AS declared
FROM members GROUP BY ALL
