SELECT own.id, count(*) AS paired_days, regr_slope(own.daily_return, leader.daily_return) AS beta,
       if(count(DISTINCT own.daily_return) > 1, corr(own.daily_return, leader.daily_return), NULL)
           AS correlation
FROM close_returns own JOIN close_returns leader ON leader.day = own.day AND leader.id = 'vorlith'
GROUP BY own.id HAVING count(*) >= 5 AND count(DISTINCT leader.daily_return) > 1
