"""Boundary-value tests that check each job against hand-computed results."""

import math

from tests.building import (
    at,
    make_message,
    make_quote,
    make_response,
    make_snapshot,
    write_data,
)
from tests.comparing import assert_rows_equal, assert_same_result
from tickloom.jobs import JOBS
from tickloom.plans.prices.backtest import backtest
from tickloom.plans.quotes import quotes_of
from tickloom.sources.datasets import stored_quotes

MAX_AMOUNT_TEXT = "9" * 33


def day(offset):
    return at(days=offset).date()


def run_job(spark, data_dir, job_name, rows, table="stored_quotes", **job_kwargs):
    return JOBS[job_name](spark, write_data(data_dir, **{table: rows}), **job_kwargs)


def test_market_index_chains_across_outage_and_ignores_entries_and_exits(
    spark, tmp_path
):
    market_caps = {"a": 300, "b": 100, "leaves": 900, "unknown": 0}
    rows = [
        make_quote(asset, at(), 10, marketCapUsd=cap)
        for asset, cap in market_caps.items()
    ]
    later_prices = {"a": 20, "b": 5, "enters": 7, "unknown": 99}
    rows += [
        make_quote(asset, at(days=3), price) for asset, price in later_prices.items()
    ]
    rows += [make_quote("alone", at(days=4))]
    expected = [
        (day(0), 0, 1.0, 1000.0),
        (day(3), 2, 1.625, 1625.0),
        (day(4), 0, 1.0, 1625.0),
    ]
    assert_rows_equal(run_job(spark, tmp_path, "market_index", rows), expected)


def test_beta_requires_five_paired_daily_returns(spark, tmp_path):
    closes = {
        "vorlith": [100, 110, 99, 108.9, 98.01, 107.811],
        "double": [100, 120, 96, 115.2, 92.16, 110.592],
        "still": [5] * 6,
        "short": [1, 2, 3, 4, 5],
    }
    rows = [
        make_quote(asset, at(days=n), p)
        for asset in closes
        for n, p in enumerate(closes[asset])
    ]
    expected = [
        ("vorlith", 5, 1.0, 1.0),
        ("double", 5, 2.0, 1.0),
        ("still", 5, 0.0, None),
    ]
    assert_rows_equal(run_job(spark, tmp_path, "leader_beta", rows), expected)


def test_listing_ends_at_rank_100_and_skips_empty_days(spark, tmp_path):
    ranks = [
        ("a", 0, 100),
        ("a", 1, 101),
        ("b", 1, 1),
        ("c", 2, 0),
        ("a", 4, 1),
        ("b", 4, 2),
    ]
    rows = [
        make_quote(asset, at(days=offset), rank=rank) for asset, offset, rank in ranks
    ]
    expected = [(day(1), "a", "left"), (day(1), "b", "new"), (day(4), "a", "returned")]
    assert_rows_equal(run_job(spark, tmp_path, "listing_changes", rows), expected)


def test_leaderboard_previous_position_uses_full_ranking_of_prior_day_only(
    spark, tmp_path
):
    rows = [make_quote(f"n{i:03}", at(), marketCapUsd=5) for i in range(101)]
    rows += [make_quote("n100", at(days=1)), make_quote("n000", at(days=2))]
    leaderboard_df = run_job(spark, tmp_path, "daily_leaderboard", rows)
    expected = [(day(0), i + 1, f"n{i:03}", None) for i in range(100)]
    expected += [(day(1), 1, "n100", 101), (day(2), 1, "n000", None)]
    assert_rows_equal(
        leaderboard_df.select("day", "position", "id", "previous_position"), expected
    )


def test_twap_caps_quote_duration_at_five_minutes_and_splits_at_midnight(
    spark, tmp_path
):
    rows = [
        make_quote("a", at(-1000), 2),
        make_quote("a", at(-100), 6),
        make_quote("a", at(100), 10),
    ]
    expected = [("a", day(-1), 400, 3.0), ("a", day(0), 400, 9.0)]
    assert_rows_equal(run_job(spark, tmp_path, "time_weighted_price", rows), expected)


def test_moving_window_excludes_quote_exactly_one_day_old(spark, tmp_path):
    rows = [
        make_quote("a", at(0), 9),
        make_quote("a", at(1), 1),
        make_quote("a", at(days=1), 2),
    ]
    expected = [
        (at(0), 1, 9.0, 9, 9),
        (at(1), 2, 5.0, 9, 1),
        (at(days=1), 2, 1.5, 2, 1),
    ]
    assert_rows_equal(
        run_job(spark, tmp_path, "moving_average", rows).drop("id"), expected
    )


def test_volatility_excludes_intervals_over_ten_minutes(spark, tmp_path):
    rows = [
        make_quote("a", at(-300), 1),
        make_quote("a", at(300), 2),
        make_quote("a", at(901), 50),
    ]
    expected = [("a", day(0), 1, 600, 12 * math.log(2))]
    assert_rows_equal(run_job(spark, tmp_path, "realized_volatility", rows), expected)


def test_price_is_forward_filled_for_less_than_one_hour(spark, tmp_path):
    rows = [make_quote("a", at(0), 1), make_quote("a", at(7201), 2)]
    expected = [("a", at(second), at(0), 1) for second in range(0, 3301, 300)]
    expected += [("a", at(second), at(7201), 2) for second in range(7500, 10801, 300)]
    assert_rows_equal(run_job(spark, tmp_path, "price_grid_fill", rows), expected)


def test_failure_streak_continues_across_hour_boundary(spark, tmp_path):
    status_codes = {0: 399, 1: 400, 3599: 429, 3600: None, 3601: 200}
    rows = [make_response(second, None, code) for second, code in status_codes.items()]
    expected = [(at(0), 1, 1, 1, 0, 2), (at(3600), 1, 0, 0, 1, 3)]
    assert_rows_equal(
        run_job(spark, tmp_path, "poll_health", rows, "feed_responses"), expected
    )


def test_lag_percentiles_are_discrete_and_equal_timestamps_are_in_order(
    spark, tmp_path
):
    rows = [
        make_message(n, make_snapshot(at(second)), at(10))
        for n, second in enumerate([5, 5, 4, 11])
    ]
    expected = [(day(0), 4, 5000, 6000, 6000, 1)]
    assert_rows_equal(
        run_job(spark, tmp_path, "delivery_lag", rows, "topic_messages"), expected
    )


def test_gap_must_exceed_ten_minutes_and_any_row_inside_rules_out_feed_outage(
    spark, tmp_path
):
    rows = [make_quote("a", at(second), 0) for second in (0, 600, 1201, 2000)]
    rows += [make_quote(None, at(1202)), make_quote("b", at(1201))]
    expected = [
        ("a", at(600), at(1201), 601, True),
        ("a", at(1201), at(2000), 799, False),
    ]
    assert_rows_equal(run_job(spark, tmp_path, "quote_gaps", rows), expected)


def test_replay_audit_compares_each_row_to_previous_stored_row(spark, tmp_path):
    second_batch = [
        make_quote("a", at(), 1, name="Renamed"),
        make_quote("a", at(), 2),
        make_quote("a", at(), 1),
    ]
    second_batch += [make_quote(None, at(9)), make_quote("a", None)]
    rows = [
        make_quote("a", at(), 1),
        *(row | {"ingestBy": "second"} for row in second_batch),
    ]
    expected = [("tester", 1, 0, 0, 0, at(), at()), ("second", 0, 1, 2, 2, at(), at(9))]
    assert_rows_equal(
        run_job(spark, tmp_path, "replay_audit", rows).drop("ingestAt"), expected
    )


def test_candles_order_quotes_by_timestamp_then_message_then_position(spark, tmp_path):
    def make_price_message(message_num, second, *prices):
        return make_message(
            message_num,
            make_snapshot(at(second), *({"id": "a", "priceUsd": p} for p in prices)),
        )

    rows = [
        make_price_message(3, 3599, 7, 5),
        make_price_message(2, 3599, 9),
        make_price_message(4, 0, 0, 3, 2),
        make_price_message(1, 3600, 1),
    ]
    expected = [("a", at(0), 3, 9, 2, 5, 5), ("a", at(3600), 1, 1, 1, 1, 1)]
    assert_rows_equal(
        run_job(spark, tmp_path, "stream_candles", rows, "topic_messages"), expected
    )


def test_successor_must_appear_within_one_week_with_similar_supply(spark, tmp_path):
    first_quotes = {
        "a": (at(), 100),
        "b": (at(0, 7), 105),
        "c": (at(1, 14), 105),
        "d": (at(0, 15), 111),
    }
    rows = [
        make_quote(asset, timestamp, 2**i, symbol="S", name="Same", supply=supply)
        for i, (asset, (timestamp, supply)) in enumerate(first_quotes.items())
    ]
    expected = [("a", "b", "S", at(), at(days=7), 2.0)]
    assert_rows_equal(run_job(spark, tmp_path, "asset_succession", rows), expected)


def test_candles_roll_up_to_weeks_that_start_on_monday(spark, tmp_path):
    prices = {at(0): 3, at(899): 8, at(900): 1, at(-1, 4): 4, at(0, 4): 6}
    candles_df = run_job(
        spark,
        tmp_path,
        "candle_rollups",
        [make_quote("a", *pair) for pair in prices.items()],
    )
    expected = [("quarter_hour", at(), 3, 8, 3, 8, 2), ("hour", at(), 3, 8, 1, 1, 3)]
    expected += [("day", at(), 3, 8, 1, 1, 3), ("week", at(days=-3), 3, 8, 1, 4, 4)]
    assert_rows_equal(candles_df.filter("quotes > 1").drop("id"), expected)


def test_breakout_trade_executes_at_next_quote(spark, tmp_path):
    prices = [5, 5, 5, 6, 8, 9, 7, 4, 10, 20, 30, 1]
    rows = [
        make_quote("a", at(days=offset), price) for offset, price in enumerate(prices)
    ]
    expected = [("a", 2, 2, 4 / 8 * 1 / 20, 0.2), ("a", 11, 0, 1.0, 0.2)]
    assert_rows_equal(
        run_job(spark, tmp_path, "breakout_backtest", rows, lookbacks=[2, 11]), expected
    )


def test_backtest_is_independent_of_block_size(spark, awkward_data):
    quotes_df = quotes_of(stored_quotes(spark, awkward_data))
    assert_same_result(
        backtest(quotes_df, [1, 12], block_quotes=7), backtest(quotes_df, [1, 12])
    )


def test_shares_and_weights_handle_total_market_cap_overflow(spark, tmp_path):
    market_caps = [MAX_AMOUNT_TEXT] * 2 + [1] * 10
    rows = [
        make_quote(f"n{i:02}", at(), marketCapUsd=cap)
        for i, cap in enumerate(market_caps)
    ]
    shares_df = run_job(spark, tmp_path, "market_dominance", rows).select(
        "cumulative_share"
    )
    assert_rows_equal(shares_df, [(0.5,)] + [(1.0,)] * 11)
    weights_df = run_job(spark, tmp_path, "capped_index_weights", rows).select("weight")
    assert_rows_equal(weights_df, [(0.1,)] * 2 + [(0.08,)] * 10)


def test_large_negative_volume_does_not_mask_other_anomalies(spark, tmp_path):
    rows = [make_quote("a", at(300 * step), 100 + step % 3) for step in range(200)]
    rows += [
        make_quote("a", at(9000), 900),
        make_quote("a", at(30_000), 100, volumeUsd24Hr=-(10**9)),
    ]
    scores_df = run_job(spark, tmp_path, "quote_anomaly_scores", rows)
    anomalies_df = scores_df.filter("is_anomaly").select("timestamp", "main_signal")
    assert_rows_equal(anomalies_df, [(at(9000), "price"), (at(30_000), "volume")])
