SELECT day, tier, count(*) AS assets, sum(marketCapUsd) AS market_cap_usd,
       sum(volumeUsd24Hr) AS volume_usd, count(*) FILTER (changePercent24Hr > 0) AS rising,
       count(*) FILTER (changePercent24Hr < 0) AS falling,
       count(*) FILTER (changePercent24Hr = 0) AS flat
FROM (SELECT *, unnest(['all', CASE WHEN rank BETWEEN 1 AND 10 THEN 'top10'
                                    WHEN rank BETWEEN 11 AND 100 THEN 'top100'
                                    ELSE 'other' END]) AS tier
      FROM closes)
GROUP BY day, tier
