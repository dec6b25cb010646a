PIVOT (SELECT * FROM stored_floats
       WHERE symbol IN ('VORL', 'QUEM', 'TESD', 'OMBX', 'HALX')
         AND day BETWEEN '2025-03-20' AND '2025-03-27')
ON symbol IN ('VORL', 'QUEM', 'TESD', 'OMBX', 'HALX') USING avg(marketCapUsd) GROUP BY timestamp
