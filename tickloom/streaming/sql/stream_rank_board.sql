SELECT (row_number() OVER (ORDER BY rank NULLS LAST, id))::INT AS position,
       timestamp, rank, id, name,
       priceUsd, changePercent24Hr, volumeUsd24Hr, vwap24Hr
FROM (
    SELECT * FROM deliveries WHERE id IS NOT NULL
    QUALIFY timestamp = max(timestamp) OVER ()
        AND row_number() OVER (PARTITION BY id, timestamp
                               ORDER BY message_id DESC, element_no DESC) = 1
)
QUALIFY position <= 100
