"""Tests for trend indicators, line simplification, and exact price comparisons."""

from itertools import pairwise

import numpy as np
import pytest

from tests.building import amount, at, to_epoch_millis, make_quote, write_data
from tests.comparing import assert_rows_equal, collect_rows
from tests.expected import read_price_histories
from tickloom.plans.market.indexes import capped_index_weights
from tickloom.plans.prices.averages import chart_simplify
from tickloom.plans.prices.pegs import peg_breaks
from tickloom.plans.prices.repair import price_repair
from tickloom.plans.prices.risk import max_drawdown
from tickloom.plans.prices.trends import ema_trend, relative_strength
from tickloom.plans.quality.values import price_spikes, quote_rule_violations


def write_price_histories(folder, **histories):
    rows = [
        make_quote(asset, at(30_000 * index), price)
        for asset, prices in histories.items()
        for index, price in enumerate(prices)
    ]
    return write_data(folder, stored_quotes=rows)


def test_ema_matches_recursive_formula(spark, set_conf, data_dir):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    expected = []
    for asset, history in read_price_histories(data_dir).items():
        fast_ema = slow_ema = float(history[0][1])
        for time, price in history:
            fast_ema += 2 / 13 * (float(price) - fast_ema)
            slow_ema += 2 / 27 * (float(price) - slow_ema)
            expected.append((asset, time, fast_ema, slow_ema))
    assert_rows_equal(ema_trend(spark, data_dir), expected)


def test_relative_strength_follows_wilders_smoothing(spark, data_dir):
    expected = []
    for asset, history in read_price_histories(data_dir).items():
        avg_gain = avg_loss = None
        for (_, prev_price), (time, price) in pairwise(history):
            gain = float(max(price - prev_price, 0))
            loss = float(max(prev_price - price, 0))
            avg_gain = gain if avg_gain is None else (13 * avg_gain + gain) / 14
            avg_loss = loss if avg_loss is None else (13 * avg_loss + loss) / 14
            rsi = (
                100 * avg_gain / (avg_gain + avg_loss)
                if avg_gain + avg_loss > 1e-12
                else None
            )
            expected.append((asset, time, avg_gain, avg_loss, rsi))
    assert_rows_equal(relative_strength(spark, data_dir), expected)


def test_peg_breaks_can_span_days_and_remain_open(spark, tmp_path):
    pegged = [1.005] * 20 + [0.9, 0.8, 1.2] + [0.995] * 16 + [1.00501]
    data = write_price_histories(tmp_path, pegged=pegged, loose=pegged[1:])
    assert_rows_equal(
        peg_breaks(spark, data),
        [
            ("pegged", at(600_000), at(690_000), 3, amount(0.8), amount(1.2)),
            ("pegged", at(1_170_000), None, 1, amount(1.00501), amount(1.00501)),
        ],
    )


def test_missing_prices_are_estimated_from_nearby_quotes_only(spark, tmp_path):
    prices = [(-100, 10), (0, 0), (300, 30), (300, 0), (3900, -1), (3901, 0)]
    data = write_data(
        tmp_path, stored_quotes=[make_quote("a", at(s), price) for s, price in prices]
    )
    assert_rows_equal(
        price_repair(spark, data).select("timestamp", "estimate"),
        [(at(0), 15.0), (at(3900), 30.0), (at(3901), None)],
    )


def yardstick_size(history) -> int:
    """Return the baseline point count: the endpoints plus every change of more than 0.25%."""
    retained = [history[0]]
    for point in history[1:]:
        if (
            400 * abs(point[1] - retained[-1][1]) > retained[-1][1]
            or point == history[-1]
        ):
            retained.append(point)
    return len(retained)


def assert_within_one_percent(simplified, histories):
    assert len(set(simplified)) == len(simplified)
    for asset, history in histories.items():
        vertices = sorted(row[1:] for row in simplified if row[0] == asset)
        assert {history[0], history[-1]} <= set(vertices) <= set(history)
        points, line = (
            np.array([(to_epoch_millis(time), price) for time, price in rows], float)
            for rows in (history, vertices)
        )
        assert np.abs(np.interp(points[:, 0], *line.T) / points[:, 1] - 1).max() <= 0.01


def test_chart_simplify_stays_within_tolerance_and_baseline_size(spark, sample_data):
    simplified = collect_rows(chart_simplify(spark, sample_data))
    histories = read_price_histories(sample_data)
    assert_within_one_percent(simplified, histories)
    assert len(simplified) <= sum(map(yardstick_size, histories.values()))


def test_chart_simplify_preserves_jumps_and_slow_drifts(spark, awkward_data, tmp_path):
    rng = np.random.default_rng(0)
    random_walks = {
        f"a{n}": 100 * np.exp(rng.normal(0, 0.004, 200).cumsum()) for n in range(20)
    }
    for data in (awkward_data, write_price_histories(tmp_path, **random_walks)):
        assert_within_one_percent(
            collect_rows(chart_simplify(spark, data)), read_price_histories(data)
        )


def test_chart_simplify_reduces_linear_series_to_endpoints(spark, tmp_path):
    data = write_price_histories(
        tmp_path, flat=[1] * 40, rising=range(1, 41), single=[5]
    )
    counts_df = chart_simplify(spark, data).groupBy("id").count()
    assert_rows_equal(counts_df, [("flat", 2), ("rising", 2), ("single", 1)])


def test_max_drawdown_returns_earliest_on_tie(spark, tmp_path):
    data = write_price_histories(tmp_path, a=[0.3, 0.3, 0.1, 0.2, 0.3, 0.9, 0.3])
    assert_rows_equal(
        max_drawdown(spark, data), [("a", 2 / 3, at(0), at(60_000), at(120_000))]
    )


def test_price_spike_threshold_is_exclusive(spark, tmp_path):
    data = write_price_histories(
        tmp_path,
        at_limit=[0.2, 0.2, 0.3, 0.2, 0.2],
        above=[0.2, 0.2, 0.30001, 0.2, 0.2],
        at_low_limit=[0.3, 0.3, 0.2, 0.3, 0.3],
        below=[0.3, 0.3, 0.19999, 0.3, 0.3],
        enormous=[1, 1, "9" * 33, 1, 1],
        too_short=[1, 1, 50, 1],
    )
    assert_rows_equal(
        price_spikes(spark, data).select("id"), [("above",), ("below",), ("enormous",)]
    )


def test_market_cap_rule_is_exact_and_handles_large_values(spark, tmp_path):
    rows = [
        make_quote("a", at(), 1.01, supply=100, marketCapUsd=100, maxSupply=0),
        make_quote(
            "a", at(), 0.00001, supply=101000.00001, marketCapUsd=1, maxSupply=0
        ),
        make_quote("a", at(), 10**30, supply=10**30, marketCapUsd=10**30, maxSupply=0),
        make_quote("a", at(), 10**15, supply=10**17, marketCapUsd=10**32, maxSupply=0),
    ]
    violations_df = quote_rule_violations(
        spark, write_data(tmp_path, stored_quotes=rows)
    )
    assert_rows_equal(
        violations_df, [(f"{index:024x}", "cap_mismatch") for index in (1, 2)]
    )


@pytest.mark.parametrize("ceiling", [0.1, 0.3])
def test_capped_weights_sum_to_one(spark, tmp_path, ceiling):
    rows = [
        make_quote(f"a{power}", at(), marketCapUsd=10**power) for power in range(12)
    ]
    weights_df = capped_index_weights(
        spark, write_data(tmp_path, stored_quotes=rows), ceiling
    )
    assert_rows_equal(
        weights_df.selectExpr("sum(weight)", "max(weight)", "count(*)"),
        [(1.0, ceiling, 12)],
    )
