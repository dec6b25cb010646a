SELECT day, id, marketCapUsd / sum(marketCapUsd) OVER (PARTITION BY day) AS cap_share,
       sum(marketCapUsd) OVER (PARTITION BY day ORDER BY marketCapUsd DESC, id)
           / sum(marketCapUsd) OVER (PARTITION BY day) AS cumulative_share
FROM closes WHERE marketCapUsd > 0
