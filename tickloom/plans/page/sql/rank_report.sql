SELECT (row_number() OVER (ORDER BY rank NULLS LAST, id NULLS LAST, _id))::INT AS position,
       rank, name,
       format(if(priceUsd > 1, '{:,.2f}', '{:,.5f}'), priceUsd) AS price_text,
       format('{:.2f}%', changePercent24Hr / 100 * 100) AS change_text,
       format(if(volumeUsd24Hr > 1, '{:,.2f}', '{:,.5f}'), volumeUsd24Hr) AS volume_text,
       format(if(vwap24Hr > 1, '{:,.2f}', '{:,.5f}'), vwap24Hr) AS vwap_text,
       CASE sign(changePercent24Hr) WHEN -1 THEN 'red' WHEN 1 THEN 'green' ELSE 'black' END AS color
FROM stored_floats
WHERE timestamp = (SELECT max(timestamp) FROM stored)
QUALIFY position <= 100
