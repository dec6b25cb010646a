SELECT id,
       (row_number() OVER (PARTITION BY id ORDER BY round(correlation, 9) DESC, peer_id))::INT
           AS position,
       peer_id, common_days, correlation
FROM pair_correlations QUALIFY position <= 5
