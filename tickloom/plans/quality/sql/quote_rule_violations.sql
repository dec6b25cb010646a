SELECT _id, rule
FROM (
    SELECT _id,
           id IS NULL OR timestamp IS NULL AS missing_key,
           coalesce(trim(symbol, ' '), '') = ''
               OR coalesce(trim(name, ' '), '') = '' AS missing_label,
           rank IS NULL OR rank < 1 AS bad_rank,
           priceUsd = 0 AS no_price,
           least(supply, maxSupply, marketCapUsd, volumeUsd24Hr, priceUsd, vwap24Hr) < 0
               AS negative_value,
           maxSupply > 0 AND supply > maxSupply AS supply_over_max,
           least(priceUsd, supply, marketCapUsd) > 0
               AND 100 * abs(priceUsd * supply - marketCapUsd) > marketCapUsd AS cap_mismatch
    FROM stored
) UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (_id))))
WHERE broken
