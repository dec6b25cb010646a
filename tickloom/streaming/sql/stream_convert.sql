WITH prices AS (
    SELECT * FROM stored WHERE priceUsd > 0 AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY _id DESC) = 1
)
SELECT request_id,
       if(timestamp <= requested_at + INTERVAL 600 SECOND, timestamp, NULL) AS quoted_at,
       if(quoted_at IS NOT NULL, prices.priceUsd, NULL) AS priceUsd,
       if(quoted_at IS NOT NULL, amount * prices.priceUsd, NULL) AS usd_value
FROM page_requests ASOF LEFT JOIN prices
  ON page_requests.symbol = prices.symbol AND requested_at <= timestamp
