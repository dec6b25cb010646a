"""Job registry. Each job takes `(spark, data_dir)` and optional parameters, and returns a DataFrame."""

from tickloom.plans.assets import history, identity, succession, supply
from tickloom.plans.ingest import backfill, republish
from tickloom.plans.market import comovement, indexes, rankings, totals
from tickloom.plans.models import anomalies, clusters, factors, forecasts, imputation
from tickloom.plans.page import (
    build,
    catalog,
    charts,
    export,
    header,
    misses,
    ranking,
    refresh,
    requests,
    selection,
)
from tickloom.plans.prices import (
    alignment,
    averages,
    backtest,
    pegs,
    repair,
    risk,
    rollups,
    trends,
)
from tickloom.plans.quality import coverage, delivery, messages, sketches, values
from tickloom.plans.store import audit, candles, merge, refill, upkeep
from tickloom.streaming import (
    alerts,
    conversion,
    end_to_end,
    publish,
    quarantine,
    refine,
    serving,
    sessions,
    windows,
)

_ALL_JOBS = (
    history.asset_history,
    identity.symbol_collisions,
    identity.asset_identity_groups,
    succession.asset_succession,
    supply.supply_dilution,
    backfill.ingest_refine,
    backfill.ingest_flatten,
    republish.snapshot_republish,
    comovement.leader_beta,
    comovement.correlated_peers,
    comovement.comovement_groups,
    indexes.market_index,
    indexes.capped_index_weights,
    rankings.daily_leaderboard,
    rankings.daily_top_movers,
    rankings.listing_changes,
    totals.market_overview,
    totals.market_dominance,
    anomalies.quote_anomaly_scores,
    clusters.asset_clusters,
    factors.market_factors,
    forecasts.volatility_forecast,
    forecasts.price_forecast,
    imputation.vwap_impute,
    build.market_page,
    refresh.page_refresh,
    catalog.symbol_catalog,
    charts.price_pivot,
    charts.marketcap_pivot,
    charts.symbol_series,
    charts.chart_downsample,
    export.all_symbols_pivot,
    header.kpi_latest,
    header.kpi_report,
    header.currency_convert,
    ranking.rank_report,
    requests.request_kpis,
    requests.convert_asof,
    misses.request_outcomes,
    misses.symbol_suggestions,
    selection.refined_scan,
    selection.latest_snapshot,
    selection.range_select,
    selection.day_select,
    alignment.price_grid_fill,
    alignment.cross_rates,
    alignment.change_24h_check,
    averages.moving_average,
    averages.time_weighted_price,
    trends.ema_trend,
    averages.chart_simplify,
    risk.daily_returns,
    risk.realized_volatility,
    risk.max_drawdown,
    trends.relative_strength,
    rollups.candle_rollups,
    repair.price_repair,
    pegs.peg_breaks,
    backtest.breakout_backtest,
    coverage.snapshot_completeness,
    coverage.quote_gaps,
    delivery.poll_health,
    delivery.delivery_lag,
    messages.message_quarantine,
    messages.number_loss_profile,
    messages.schema_drift,
    sketches.approx_change_quantiles,
    sketches.approx_distinct_counts,
    sketches.approx_hot_symbols,
    values.quote_rule_violations,
    values.frozen_prices,
    values.price_spikes,
    audit.topic_store_reconcile,
    audit.replay_audit,
    candles.daily_candles_refresh,
    merge.store_merge,
    refill.store_refill,
    upkeep.store_compact,
    upkeep.store_retention,
    alerts.stream_price_alerts,
    conversion.stream_convert,
    end_to_end.feed_to_rank_report,
    end_to_end.publish_in_order,
    end_to_end.connector_page,
    publish.publish_normalize,
    refine.stream_refine,
    refine.stream_dedupe,
    quarantine.stream_quarantine,
    serving.stream_latest_quotes,
    serving.stream_rank_board,
    sessions.stream_coverage_sessions,
    windows.stream_candles,
    windows.stream_sliding_mean,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
