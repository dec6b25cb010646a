"""Validate skew-resistant operators against brute-force results on synthetic data with a hot key."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, spark_partition_id, when

from tests import expected
from tests.building import at
from tests.comparing import assert_rows_equal, assert_same_result
from tickloom.operators.asof import join_as_of
from tickloom.operators.components import find_connected_components
from tickloom.operators.correlation import find_top_correlated, build_correlation_edges
from tickloom.operators.narrowing import prefilter_by_keys
from tickloom.operators.neighbours import with_row_window_columns
from tickloom.operators.running import (
    with_running_aggregates,
    running_count,
    running_max,
    running_sum,
)
from tickloom.operators.runs import equal_runs
from tickloom.operators.salting import salted_lookup_join

SERIES_SCHEMA = "key string, timestamp timestamp_ntz, value int"


@pytest.fixture(scope="module")
def series_rows():
    rng = random.Random(0)
    rows_per_key = {"hot": 400, "warm": 20, "cold": 1}
    return [
        (key, at(600 * tick), rng.randint(0, 2))
        for key, num_rows in rows_per_key.items()
        for tick in sorted(rng.sample(range(1500), num_rows))
    ]


def max_partition_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_match_native_window_functions(spark, as_on_a_cluster, keys):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 5 + [None, f"k{n}"]), rng.choice([None, 1, 1, 1, n]), n)
        for n in range(2000)
    ]
    df = spark.createDataFrame(rows, "key string, size int, n int")
    actual_df = with_running_aggregates(
        df,
        keys,
        [-col("size"), "n"],
        place=running_count(),
        total=running_sum(col("size")),
        before=running_max(col("n"), inclusive=False),
    )
    window = Window.partitionBy(*keys).orderBy(-col("size"), "n")
    expected_df = df.select(
        "*",
        row_number().over(window).alias("place"),
        F.sum("size").over(window).alias("total"),
        F.max("n")
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("before"),
    )
    assert_same_result(actual_df, expected_df)


def test_hot_key_is_distributed_across_partitions(spark, as_on_a_cluster):
    skewed_df = spark.range(20_000).withColumn("key", when(col("id") >= 0, "hot"))
    lookup_df = spark.createDataFrame([("hot", 1)], "key string, value int")
    assert (
        max_partition_share(
            with_running_aggregates(skewed_df, ["key"], ["id"], place=running_count())
        )
        < 0.4
    )
    assert (
        max_partition_share(
            salted_lookup_join(skewed_df, lookup_df, ["key"], spread_by="id")
        )
        < 0.4
    )


@pytest.mark.parametrize("most, kept", [(3, [0, 4]), (2, range(6))])
def test_prefilter_is_skipped_when_keys_exceed_broadcast_limit(spark, most, kept):
    assert_rows_equal(
        prefilter_by_keys(spark.range(6), spark.range(0, 12, 4), most),
        [(n,) for n in kept],
    )


def test_lag_and_lead_cross_day_boundaries(spark, series_rows):
    def build_columns(window):
        lag_col = lag("timestamp", 3)
        lead_col = lead("timestamp", 2)
        return {"back": lag_col.over(window), "ahead": lead_col.over(window)}

    series_df = spark.createDataFrame(series_rows, SERIES_SCHEMA)
    expected_df = series_df.withColumns(
        build_columns(Window.partitionBy("key").orderBy("timestamp"))
    )
    assert_same_result(
        with_row_window_columns(series_df, ["key"], build_columns, reach=3), expected_df
    )


def test_nonconsecutive_repeat_within_a_day_starts_new_run(spark):
    points = [
        (at(0), 1),
        (at(1), 2),
        (at(2), 1),
        (at(0, 1), 1),
        (at(0, 5), 1),
        (at(1, 5), None),
    ]
    series_df = spark.createDataFrame(
        [("a", *point) for point in points], SERIES_SCHEMA
    )
    assert_rows_equal(
        equal_runs(series_df, ["key"], ["value"]),
        [
            ("a", 1, at(0), at(0), 1, False),
            ("a", 2, at(1), at(1), 1, False),
            ("a", 1, at(2), at(days=5), 3, False),
            ("a", None, at(1, 5), at(1, 5), 1, True),
        ],
    )


@pytest.mark.parametrize(
    "within, forward", [(None, False), (1200, False), (200_000, True)]
)
def test_as_of_join_finds_the_nearest_row(
    spark, as_on_a_cluster, series_rows, within, forward
):
    rng = random.Random(1)
    probes = [
        (
            n,
            rng.choice(["hot", "warm", "cold", "unknown", None]),
            at(300 * rng.randint(-50, 3500)),
        )
        for n in range(600)
    ]
    probes += [(n, "hot", at(days=3)) for n in range(600, 900)]

    def find_nearest_timestamp(key, probe_time):
        sign = 1 if forward else -1
        candidates = [
            (sign * (t - probe_time).total_seconds(), t)
            for k, t, _ in series_rows
            if k == key
        ]
        in_tolerance = [
            pair for pair in candidates if 0 <= pair[0] <= (within or float("inf"))
        ]
        return min(in_tolerance, default=(None, None))[1]

    probes_df = spark.createDataFrame(probes, "n int, key string, time timestamp_ntz")
    series_df = spark.createDataFrame(series_rows, SERIES_SCHEMA)
    joined_df = join_as_of(
        probes_df, series_df, ["key"], col("time"), "n", within, forward
    )
    expected_rows = [(n, find_nearest_timestamp(*probe)) for n, *probe in probes]
    assert_rows_equal(joined_df.select("n", "match.timestamp"), expected_rows)


def test_connected_components_handle_long_chains_and_high_degree_nodes(
    spark, as_on_a_cluster
):
    rng = random.Random(0)
    ids = [f"n{i}" for i in range(900)]
    rng.shuffle(ids)
    edges = list(zip(ids[:300], ids[1:301])) + [
        (ids[301], node) for node in ids[301:600]
    ]
    edges += [tuple(rng.sample(ids[600:], 2)) for _ in range(120)] * 2
    components_df = find_connected_components(
        spark.createDataFrame([(node,) for node in ids], "id string"),
        spark.createDataFrame(edges, "a string, b string"),
    )
    assert_rows_equal(components_df, expected.groups(ids, edges))


@pytest.fixture(scope="module", params=[60, 700])
def daily_values(request):
    """Return groups of correlated daily series with missing values.

    Edge cases include a perfectly correlated pair and a series that is constant except for one
    spike. Series after the first 60 form two cohorts by date coverage and include duplicates
    and a constant series.
    """
    rng = np.random.default_rng(0)
    num_series = request.param
    base_signals = rng.normal(size=(20, 6))[:, rng.integers(6, size=num_series)]
    values = (
        base_signals + rng.normal(size=(20, num_series)) * rng.random(num_series) * 0.6
    )
    values[:, :60][rng.random((20, 60)) < 0.2] = np.nan
    values[:, 60:70], values[:, 70:71], values[:5, 600:] = (
        base_signals[:, :1],
        0.3,
        np.nan,
    )
    values[:, 1] = 3 * values[:, 0]
    values[:, 2] = [1e6, *[0.1] * 19]
    values[:, 3] = [1e6, *values[1:, 4] * 1e-6]
    days = [at(days=day).date() for day in range(20)]
    return pd.DataFrame(values, days, [f"s{i:03}" for i in range(num_series)])


def make_series_df(spark, wide_pdf):
    rows = [
        (series_id, day, value) for (day, series_id), value in wide_pdf.stack().items()
    ]
    return spark.createDataFrame(rows, "id string, day date, value double")


@pytest.mark.parametrize("blocks", [None, 7])
def test_top_correlated_matches_brute_force(spark, daily_values, blocks):
    block_size = blocks and daily_values.shape[1] // blocks + 1
    expected_rows = []
    for series_id, correlations in daily_values.corr(min_periods=12).items():
        peers = correlations.drop(series_id).dropna()
        top_peers = sorted(
            peers.index, key=lambda peer: (-round(peers[peer], 9), peer)
        )[:3]
        for position, peer in enumerate(top_peers, 1):
            overlap_days = len(daily_values[[series_id, peer]].dropna())
            expected_rows.append(
                (series_id, position, peer, overlap_days, float(peers[peer]))
            )
    assert_rows_equal(
        find_top_correlated(make_series_df(spark, daily_values), 3, 12, block_size),
        expected_rows,
    )


@pytest.mark.parametrize("blocks", [None, 7])
def test_correlation_edges_yield_same_components_as_brute_force(
    spark, daily_values, blocks
):
    block_size = blocks and daily_values.shape[1] // blocks + 1
    correlations = daily_values.corr(min_periods=12).stack()
    edges = build_correlation_edges(
        make_series_df(spark, daily_values), 0.95, 12, block_size
    ).collect()
    ids = daily_values.columns
    assert expected.groups(ids, edges) == expected.groups(
        ids, correlations[correlations >= 0.95].index
    )
