WITH known AS (
    SELECT symbol, min(rank) AS best_rank, upper(regexp_replace(symbol, '\s', '', 'g')) AS plain
    FROM stored WHERE symbol IS NOT NULL GROUP BY symbol
),
missed AS (
    SELECT symbol, count(*) AS requests, upper(regexp_replace(symbol, '\s', '', 'g')) AS plain
    FROM page_requests ANTI JOIN known USING (symbol) WHERE symbol IS NOT NULL GROUP BY symbol
),
-- DuckDB counts edits in bytes, so each letter of a pair is first replaced by a one-byte sign.
pairs AS (
    SELECT missed.symbol, known.symbol AS suggestion, best_rank,
           missed.plain || known.plain AS letters,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS signs,
           levenshtein(translate(missed.plain, letters, signs),
                       translate(known.plain, letters, signs))::INT AS edits
    FROM missed JOIN known ON abs(length(missed.plain) - length(known.plain)) <= 1
)
SELECT missed.symbol, requests, suggestion, edits
FROM missed LEFT JOIN pairs ON pairs.symbol = missed.symbol AND edits <= 1
QUALIFY row_number() OVER (PARTITION BY missed.symbol ORDER BY edits, best_rank, suggestion) = 1
