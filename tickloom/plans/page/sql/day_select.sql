SELECT * FROM stored WHERE timestamp::DATE = '2025-03-28'
