"""Validate sketches against exact counts and trained models against holdout days."""

import random
from collections import Counter
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from tests.building import at, make_quote, read_rows, write_data
from tests.comparing import assert_rows_equal, assert_same_result, collect_rows
from tests.expected import select
from tickloom.plans.models.anomalies import quote_anomaly_scores
from tickloom.plans.models.clusters import FEATURES, asset_clusters
from tickloom.plans.models.factors import market_factors
from tickloom.plans.models.forecasts import price_forecast, volatility_forecast
from tickloom.plans.models.imputation import vwap_impute
from tickloom.plans.quality import sketches


@pytest.fixture(params=["small_data", "sample_data"])
def market_data(request):
    return request.getfixturevalue(request.param)


def read_evaluation(spark, work_dir):
    return spark.read.parquet(f"{work_dir}/evaluation").first()


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    changes_sql = "SELECT day, list(changePercent24Hr) FROM stored_floats GROUP BY day"
    changes_by_day = dict(select(data_dir, changes_sql))
    for day, count, *quantiles in collect_rows(
        sketches.approx_change_quantiles(spark, data_dir)
    ):
        values = np.array(changes_by_day.pop(day))
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip([0.05, 0.5, 0.95], quantiles):
            assert value in values
            assert (values < value).sum() <= (probability + 0.002) * count + 1
            assert (values <= value).sum() >= (probability - 0.002) * count - 1
    assert not changes_by_day


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows = select(
        data_dir, "SELECT day, id, timestamp FROM stored_floats WHERE id IS NOT NULL"
    )
    actual = collect_rows(sketches.approx_distinct_counts(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == Counter(row[0] for row in rows)
    for day, _, *estimates in actual:
        exact_counts = []
        for window_days in (1, 7):
            quotes = {row[1:] for row in rows if 0 <= (day - row[0]).days < window_days}
            exact_counts += [len({asset for asset, _ in quotes}), len(quotes)]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_hot_symbols_finds_heavy_hitters_in_long_tailed_data(spark, tmp_path):
    counts = {"VORL": 12_000, "": 400, "vorl": 199, None: 5_000}
    symbols = [*Counter(counts).elements(), *(f"rare-{n}" for n in range(27_401))]
    random.Random(0).shuffle(symbols)
    requests = [{"request_id": n, "symbol": symbol} for n, symbol in enumerate(symbols)]
    input_dir = write_data(tmp_path, page_requests=requests)
    actual = sketches.approx_hot_symbols(spark, input_dir).collect()
    assert {row.total_requests for row in actual} == {40_000}
    estimates = {row.symbol: row.requests for row in actual}
    assert estimates == pytest.approx({"VORL": 12_000, "": 400}, abs=50)


def test_volatility_forecast_beats_persistence_baseline(spark, market_data, tmp_path):
    forecast_df = volatility_forecast(spark, market_data, work_dir=str(tmp_path))
    holdout_rows = select(
        market_data,
        """SELECT id, day, abs(daily_return) AS move,
                  lag(move, 1, 0) OVER (PARTITION BY id ORDER BY day)
           FROM close_returns QUALIFY day >= '2025-03-24'""",
    )
    assert_rows_equal(
        forecast_df.drop("predicted_move"), [row[:3] for row in holdout_rows]
    )

    pdf = forecast_df.toPandas()
    model_error = (pdf.predicted_move - pdf.actual_move).abs().clip(upper=0.25).mean()
    baseline_error = np.mean(
        [min(abs(move - prev_move), 0.25) for *_, move, prev_move in holdout_rows]
    )
    assert (
        pdf.predicted_move.between(0, 1).all() and model_error <= 0.95 * baseline_error
    )
    assert pdf.predicted_move.rank().corr(pdf.actual_move.rank()) >= 0.05
    assert tuple(read_evaluation(spark, tmp_path)) == pytest.approx(
        (model_error, baseline_error)
    )


@pytest.mark.parametrize("data, widest", [("sample_data", 6), ("small_data", 12)])
def test_prediction_intervals_meet_coverage_and_width_bounds(
    spark, request, tmp_path, data, widest
):
    """The width limit is a multiple of the median move, which small_data's many pegged assets lower."""
    market_data = request.getfixturevalue(data)
    pdf = price_forecast(spark, market_data, work_dir=str(tmp_path)).toPandas()
    [(expected_count,)] = select(
        market_data, "SELECT count(*) FROM close_returns WHERE day >= '2025-03-24'"
    )
    actual = pdf.actual_close.astype(float)
    previous = pdf.previous_close.astype(float)
    coverage = actual.between(pdf.lower_bound, pdf.upper_bound).mean()
    median_width = ((pdf.upper_bound - pdf.lower_bound) / previous).median()
    assert len(pdf) == expected_count and (pdf.lower_bound > 0).all()
    assert pdf.forecast.between(pdf.lower_bound, pdf.upper_bound).all()
    assert (
        0.65 <= coverage <= 0.95
        and median_width <= widest * (actual / previous - 1).abs().median()
    )
    assert read_evaluation(spark, tmp_path).coverage == pytest.approx(coverage)


@pytest.mark.parametrize("job", [volatility_forecast, price_forecast])
def test_forecasts_have_no_lookahead_bias(spark, small_data, tmp_path, job):
    rows = read_rows(small_data, "stored_quotes")
    for i, row in enumerate(rows):
        if row["timestamp"] and row["timestamp"] >= datetime(2025, 3, 26):
            row["priceUsd"] *= 2 + i % 3

    def run_forecast(input_dir):
        forecast_df = job(spark, input_dir).drop("actual_move", "actual_close")
        return forecast_df.where(forecast_df.day <= date(2025, 3, 26))

    assert_same_result(
        run_forecast(write_data(tmp_path, stored_quotes=rows)), run_forecast(small_data)
    )


def test_vwap_imputation_beats_price_baseline(spark, market_data, tmp_path):
    imputed_df = vwap_impute(spark, market_data, work_dir=str(tmp_path))
    expected_rows = select(
        market_data,
        """SELECT id, timestamp, if(vwap24Hr > 0, 'holdout', 'missing'), vwap24Hr,
                  abs(priceUsd / vwap24Hr - 1)
           FROM quotes WHERE vwap24Hr <= 0 OR day >= '2025-03-24'""",
    )
    assert_rows_equal(imputed_df.drop("estimate"), [row[:4] for row in expected_rows])

    pdf = imputed_df.toPandas()
    holdout = pdf[pdf.role == "holdout"]
    model_error = (holdout.estimate / holdout.vwap24Hr.astype(float) - 1).abs().median()
    assert (pdf.estimate > 0).all()
    assert model_error <= 0.85 * np.median(
        [row[4] for row in expected_rows if row[2] == "holdout"]
    )
    assert read_evaluation(spark, tmp_path).model_error == pytest.approx(
        model_error, rel=0.02
    )


def test_vwap_imputation_has_no_holdout_leakage(spark, small_data, tmp_path):
    rows = read_rows(small_data, "stored_quotes")
    for row in rows:
        if row["timestamp"] and row["timestamp"] >= datetime(2025, 3, 24):
            row["vwap24Hr"] *= 3
    perturbed_df = vwap_impute(spark, write_data(tmp_path, stored_quotes=rows))
    assert_same_result(
        perturbed_df.drop("vwap24Hr"), vwap_impute(spark, small_data).drop("vwap24Hr")
    )


def test_clusters_are_compact_and_converged(spark, market_data):
    clusters_df = asset_clusters(spark, market_data)
    features_sql = """
        SELECT id, median(abs(daily_return)), log10(median(cap)), median(volumeUsd24Hr / cap)
        FROM (SELECT *, if(marketCapUsd > 0, marketCapUsd::DOUBLE, NULL) AS cap FROM closes)
        LEFT JOIN close_returns USING (id, day)
        GROUP BY id HAVING count(daily_return) >= 5 AND count(cap) > 0
    """
    assert_rows_equal(clusters_df.drop("cluster_id"), select(market_data, features_sql))

    pdf = clusters_df.toPandas()
    features = pdf[list(FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(pdf.cluster_id).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        squared_distances[pdf.index, pdf.cluster_id].sum() <= 0.6 * scaled_features.size
    )
    assert (squared_distances.argmin(axis=1) == pdf.cluster_id).mean() >= 0.98


def test_market_factors_match_dense_svd(spark, data_dir):
    returns = pd.DataFrame(
        select(data_dir, "FROM close_returns"), columns=["id", "day", "value"]
    )
    wide_pdf = returns.pivot(index="day", columns="id", values="value").dropna(
        axis=1, thresh=10
    )
    clipped = wide_pdf.clip(-0.5, 0.5)
    _, singular_values, components = np.linalg.svd((clipped - clipped.mean()).fillna(0))

    factors_pdf = market_factors(spark, data_dir).toPandas()
    assert len(factors_pdf) == 3 * len(wide_pdf.columns)
    for factor, group in factors_pdf.set_index("id").groupby("factor"):
        loadings = group.loading[wide_pdf.columns].to_numpy()
        expected = components[factor - 1]
        assert loadings * np.sign(loadings @ expected) == pytest.approx(
            expected, abs=1e-9
        )
        explained_variance_ratio = (
            singular_values[factor - 1] ** 2 / (singular_values**2).sum()
        )
        assert group.explained_share.to_numpy() == pytest.approx(
            explained_variance_ratio
        )


def test_every_quote_gets_a_finite_anomaly_score(spark, data_dir):
    scores_df = quote_anomaly_scores(spark, data_dir)
    finite_df = scores_df.where("score >= 0 AND score < 1e300").select(
        "id", "timestamp"
    )
    assert_rows_equal(finite_df, select(data_dir, "SELECT id, timestamp FROM quotes"))


def test_only_injected_anomalies_are_flagged(spark, tmp_path):
    """A 5% price jump is anomalous for the low-volatility asset but normal for the volatile one."""
    rng = np.random.default_rng(0)
    rows = []
    for asset, volatility in {"calm": 0.001, "wild": 0.04}.items():
        prices = 100 * np.exp(rng.normal(0, volatility, 600).cumsum())
        volumes = 1e6 * np.exp(rng.normal(0, 0.01, 600))
        prices[100] *= 1.05
        volumes[288] *= 10
        volumes[400] = 0
        ranks = [90 if n == 500 else 7 for n in range(600)]
        rows += [
            make_quote(
                asset, at(300 * n), prices[n], volumeUsd24Hr=volumes[n], rank=ranks[n]
            )
            for n in range(600)
        ]
    scores_df = quote_anomaly_scores(spark, write_data(tmp_path, stored_quotes=rows))
    expected_anomalies = [("calm", 100, "price")]
    for asset in ("calm", "wild"):
        expected_anomalies += [(asset, 288, "volume"), (asset, 500, "rank")]
    assert_rows_equal(
        scores_df.where("is_anomaly").select("id", "timestamp", "main_signal"),
        [
            (asset, at(300 * index), signal)
            for asset, index, signal in expected_anomalies
        ],
    )
