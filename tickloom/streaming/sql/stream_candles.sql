SELECT id, date_trunc('hour', timestamp) AS hour_start,
       first(priceUsd ORDER BY timestamp, message_id, element_no) AS open_price,
       max(priceUsd) AS high_price, min(priceUsd) AS low_price,
       last(priceUsd ORDER BY timestamp, message_id, element_no) AS close_price,
       count(*) AS deliveries
FROM deliveries WHERE id IS NOT NULL AND timestamp IS NOT NULL AND priceUsd > 0
GROUP BY id, hour_start
