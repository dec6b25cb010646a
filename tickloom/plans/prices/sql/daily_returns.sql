SELECT own.id, own.day, own.priceUsd AS close_price,
       own.ticks / day_ago.ticks - 1 AS return_1d, own.ticks / week_ago.ticks - 1 AS return_7d,
       own.ticks / first(own.ticks) OVER (PARTITION BY own.id ORDER BY own.day) - 1 AS return_total
FROM closes own
LEFT JOIN closes day_ago ON day_ago.id = own.id AND day_ago.day = own.day - 1
LEFT JOIN closes week_ago ON week_ago.id = own.id AND week_ago.day = own.day - 7
