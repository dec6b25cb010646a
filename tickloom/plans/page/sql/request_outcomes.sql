SELECT request_id, symbol,
       CASE WHEN date_from IS NULL OR date_to IS NULL THEN 'incomplete_range'
            WHEN date_from > date_to THEN 'reversed_range'
            WHEN NOT EXISTS (FROM stored WHERE stored.symbol = request.symbol) THEN 'unknown_symbol'
            WHEN EXISTS (FROM stored WHERE stored.symbol = request.symbol
                                       AND timestamp::DATE BETWEEN date_from AND date_to)
                 THEN 'ready'
            ELSE 'no_rows_in_range' END AS outcome
FROM page_requests request
