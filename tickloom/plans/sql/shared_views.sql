-- Views that every statement may use. They are put in front of it as a WITH clause.
message_texts AS (
    SELECT message_id, received_at, value, CASE WHEN json_valid(text) THEN text END AS text
    FROM (SELECT *, try(decode(value)) AS text FROM topic_messages)
),
published_lines AS (
    SELECT response_id, fetched_at, line_no::INT AS line_no,
           CASE WHEN json_valid(line) THEN line END AS text
    FROM (
        SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, regexp_split_to_array(body, '\r\n|\r|\n') AS lines
              FROM feed_responses WHERE status_code < 400)
    )
    WHERE json_valid(line)
),
snapshots AS NOT MATERIALIZED (
    SELECT origin, message_id, received_at,
           CASE WHEN json_type(text, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(text ->> '$.timestamp' AS BIGINT) END AS millis,
           json_extract(
               regexp_replace(text, '([^\\]":\s*)(-?\d+[.eE][\d.eE+-]*)', '\1"\2"', 'g'),
               '$.data[*]'
           ) AS data
    FROM (SELECT 'topic' AS origin, message_id, received_at, text FROM message_texts
          UNION ALL
          SELECT 'feed', response_id, fetched_at, text FROM published_lines)
    WHERE json_type(text) = 'OBJECT'
),
elements AS NOT MATERIALIZED (
    SELECT * EXCLUDE (element), element ->> 'id' AS id, element ->> 'rank' AS rank,
           element ->> 'symbol' AS symbol, element ->> 'name' AS name,
           element ->> 'supply' AS supply, element ->> 'maxSupply' AS maxSupply,
           element ->> 'marketCapUsd' AS marketCapUsd, element ->> 'volumeUsd24Hr' AS volumeUsd24Hr,
           element ->> 'priceUsd' AS priceUsd, element ->> 'changePercent24Hr' AS changePercent24Hr,
           element ->> 'vwap24Hr' AS vwap24Hr, element ->> 'explorer' AS explorer
    FROM (
        SELECT * EXCLUDE (data), unnest(data) AS element, generate_subscripts(data, 1) AS element_no
        FROM snapshots
        WHERE len(list_filter(data, lambda item: json_type(item) NOT IN ('OBJECT', 'NULL'))) = 0
    )
),
typed_elements AS NOT MATERIALIZED (
    SELECT id, try_cast(regexp_extract(rank, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INT) AS rank,
           symbol, name,
           coalesce(try_cast(COLUMNS('.*(?:upply|Usd|24Hr)$') AS DECIMAL(38, 5)), 0) AS '\0',
           coalesce(explorer, 'N/D') AS explorer,
           make_timestamp(millis // 1000 * 1000000) AS timestamp,
           origin, message_id, element_no, received_at
    FROM elements
),
deliveries AS (SELECT * EXCLUDE (origin) FROM typed_elements WHERE origin = 'topic'),
refined AS (SELECT * EXCLUDE (message_id, element_no, received_at) FROM deliveries),
stored AS (SELECT * EXCLUDE (ingestBy, ingestAt, refinedBy, refinedAt) FROM stored_quotes),
-- By way of text, a decimal becomes the nearest double.
stored_floats AS (
    SELECT _id, id, rank, symbol, name, timestamp, timestamp::DATE AS day,
           COLUMNS('.*(?:upply|Usd|24Hr)$')::VARCHAR::DOUBLE AS '\0',
           row_number() OVER (ORDER BY timestamp, id NULLS FIRST, _id) AS row_order
    FROM stored WHERE timestamp IS NOT NULL
),
quotes AS (
    SELECT *, timestamp::DATE AS day, epoch(timestamp)::BIGINT AS second,
           (priceUsd * 100000)::HUGEINT AS ticks
    FROM stored
    WHERE id IS NOT NULL AND timestamp IS NOT NULL AND priceUsd > 0
    QUALIFY row_number() OVER (PARTITION BY id, timestamp ORDER BY _id DESC) = 1
),
closes AS (
    SELECT * FROM quotes
    QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY timestamp DESC) = 1
),
close_returns AS (
    SELECT today.id, today.day, (today.ticks - before.ticks) / before.ticks AS daily_return
    FROM closes today JOIN closes before ON before.id = today.id AND before.day = today.day - 1
),
pair_correlations AS (
    SELECT own.id, peer.id AS peer_id, count(*) AS common_days,
           corr(own.daily_return, peer.daily_return) AS correlation
    FROM close_returns own JOIN close_returns peer ON peer.day = own.day AND peer.id <> own.id
    GROUP BY ALL
    HAVING count(*) >= 10
       AND min(own.daily_return) < max(own.daily_return)
       AND min(peer.daily_return) < max(peer.daily_return)
)
