SELECT own.id, own.timestamp, base.timestamp AS base_at,
       100 * (own.ticks - base.ticks) / base.ticks AS computed_percent,
       own.changePercent24Hr AS reported_percent
FROM quotes own ASOF JOIN quotes base ON own.id = base.id AND own.second - 24 * 3600 >= base.second
WHERE own.second - base.second <= 26 * 3600
