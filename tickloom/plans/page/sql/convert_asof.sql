WITH prices AS (
    SELECT * FROM stored WHERE priceUsd > 0 AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, timestamp
                               ORDER BY id DESC NULLS LAST, _id DESC) = 1
)
SELECT request_id, timestamp AS quoted_at, priceUsd, amount * priceUsd AS usd_value
FROM page_requests ASOF LEFT JOIN prices
  ON page_requests.symbol = prices.symbol AND requested_at >= timestamp
