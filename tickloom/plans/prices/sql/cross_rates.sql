SELECT own.id, own.timestamp,
       if(own.second - base.second <= 300, base.timestamp, NULL) AS base_at,
       if(base_at IS NOT NULL, own.ticks / base.ticks, NULL) AS rate
FROM quotes own
ASOF LEFT JOIN (SELECT * FROM quotes WHERE id = 'vorlith') base ON own.second >= base.second
