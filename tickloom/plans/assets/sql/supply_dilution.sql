SELECT id,
       first(supply ORDER BY timestamp, _id) FILTER (supply > 0) AS first_supply,
       last(supply ORDER BY timestamp, _id) FILTER (supply > 0) AS last_supply,
       (last_supply - first_supply) / first_supply AS supply_growth,
       last(maxSupply ORDER BY timestamp, _id) FILTER (maxSupply > 0) AS max_supply,
       last_supply / max_supply AS issued_share,
       max_supply::DOUBLE * last(priceUsd ORDER BY timestamp, _id) FILTER (priceUsd > 0)
           AS diluted_cap_usd
FROM stored WHERE id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY id HAVING max(supply) > 0
