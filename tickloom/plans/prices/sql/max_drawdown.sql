WITH troughs AS (
    SELECT id, timestamp, 1 - ticks / peak AS fall, if(ticks < peak, peak, NULL) AS lost_peak
    FROM (SELECT *, max(ticks) OVER (PARTITION BY id ORDER BY timestamp) AS peak FROM quotes)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fall DESC, timestamp) = 1
)
SELECT id, fall AS max_drawdown,
       min(quotes.timestamp) FILTER (ticks = lost_peak) AS peak_at,
       if(fall > 0, troughs.timestamp, NULL) AS trough_at,
       min(quotes.timestamp) FILTER (ticks >= lost_peak AND quotes.timestamp > troughs.timestamp)
           AS recovered_at
FROM troughs JOIN quotes USING (id) GROUP BY id, fall, troughs.timestamp
