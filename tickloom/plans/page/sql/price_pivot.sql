PIVOT (SELECT * FROM stored_floats WHERE symbol IN ('VORL', 'QUEM', 'TESD', 'OMBX', 'HALX'))
ON symbol IN ('VORL', 'QUEM', 'TESD', 'OMBX', 'HALX') USING avg(priceUsd) GROUP BY timestamp
