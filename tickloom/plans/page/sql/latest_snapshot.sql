SELECT * FROM stored WHERE timestamp = (SELECT max(timestamp) FROM stored)
