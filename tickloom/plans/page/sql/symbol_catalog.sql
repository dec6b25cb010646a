SELECT symbol, min(rank) AS best_rank,
       row_number() OVER (ORDER BY min(rank) NULLS LAST, symbol) AS position,
       '128/color/' || lower(symbol) || '.png' AS icon_path
FROM stored WHERE symbol IS NOT NULL GROUP BY symbol
