SELECT day, if(changePercent24Hr > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY day, side ORDER BY abs(changePercent24Hr) DESC, id))::INT
           AS position,
       id, priceUsd, changePercent24Hr
FROM closes WHERE changePercent24Hr <> 0 QUALIFY position <= 10
