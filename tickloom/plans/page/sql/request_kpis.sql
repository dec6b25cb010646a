WITH selections AS (
    SELECT choice.*, count(*) AS selected_rows,
           min(row_order) AS first_row, max(row_order) AS last_row
    FROM (SELECT DISTINCT symbol, date_from, date_to FROM page_requests) choice
    JOIN stored_floats ON stored_floats.symbol = choice.symbol AND day BETWEEN date_from AND date_to
    GROUP BY ALL
)
SELECT request_id, selections.symbol, selected_rows, opening.name, opening.rank, closing.priceUsd,
       closing.supply, closing.maxSupply, closing.marketCapUsd, closing.volumeUsd24Hr,
       closing.changePercent24Hr / 100 AS change_fraction, amount * closing.priceUsd AS usd_value
FROM page_requests
JOIN selections USING (symbol, date_from, date_to)
JOIN stored_floats opening ON opening.row_order = first_row
JOIN stored_floats closing ON closing.row_order = last_row
