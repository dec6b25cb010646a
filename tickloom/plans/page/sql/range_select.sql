SELECT * FROM stored WHERE symbol = 'VORL' AND timestamp::DATE BETWEEN '2025-03-20' AND '2025-03-27'
