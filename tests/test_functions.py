"""Validate column expressions against Python's formatting, parsing and datetime handling."""

import json
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tests.awkward import MALFORMED_PAYLOADS
from tests.building import EPOCH, amount, to_epoch_millis
from tests.comparing import collect_rows
from tests.expected import INVALID_JSON, parse_strict_json
from tickloom.functions import numbers, times
from tickloom.functions import strict_json as strict

DECIMAL = pa.decimal128(38, 5)


def evaluate(spark, values, arrow_type, *functions):
    table = pa.table({"x": pa.array(values, arrow_type)})
    df = spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )
    return collect_rows(
        df.select(*(f(col("x")).alias(f"y{i}") for i, f in enumerate(functions)))
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_amount_returns_decimal_or_null(spark, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    valid_cases = {
        "1.000005": "1.00001",
        "-1.234565": "-1.23457",
        " +12 ": "12",
        "1e3": "1000",
        "5E-6": "0.00001",
        "4.9e-6": "0",
        ".5": "0.5",
        "1e-99999999": "0",
        "9" * 33: "9" * 33,
    }
    invalid_inputs = ["", "-", "N/A", "NaN", "Infinity", "1,000"]
    invalid_inputs += ["1e400", "1e2147483647", "9" * 33 + ".999995"]
    actual = evaluate(
        spark, [*valid_cases, *invalid_inputs, None], pa.string(), numbers.parse_amount
    )
    assert [value for (value,) in actual] == [
        *map(Decimal, valid_cases.values()),
        *[None] * 10,
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_whole_number_truncates_fractional_part(spark, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    cases = {
        "7": 7,
        " +7 ": 7,
        "7.9": 7,
        "-1.9": -1,
        "1.": 1,
        ".5": 0,
        "-2147483648": -(2**31),
    }
    cases |= dict.fromkeys(["", ".", "-", "unranked", "1e2", "2147483648", "1 2", None])
    actual = evaluate(spark, list(cases), pa.string(), numbers.parse_whole_number)
    assert [value for (value,) in actual] == list(cases.values())


def test_mean_amount_handles_decimal_sum_overflow(spark):
    [(mean,)] = evaluate(spark, [amount("9" * 33)] * 3, DECIMAL, numbers.mean_amount)
    assert mean == pytest.approx(1e33)


def test_time_functions_ignore_session_time_zone(spark):
    dst_transitions = [datetime(2025, 3, 9, 2, 30), datetime(2025, 11, 2, 1, 30)]
    timestamps = [*dst_transitions, datetime(1969, 1, 1, 0, 30)]
    actual = evaluate(
        spark,
        timestamps,
        pa.timestamp("us"),
        times.epoch_millis,
        lambda x: times.from_epoch_seconds(times.epoch_seconds(x)),
        lambda x: times.period_start(x, 3600),
    )
    assert actual == [
        (to_epoch_millis(ts), ts, ts.replace(minute=0)) for ts in timestamps
    ]

    instant = datetime(2025, 3, 9, 2, 30, 0, 123456, timezone.utc)
    actual = evaluate(
        spark,
        [instant],
        pa.timestamp("us", "UTC"),
        times.utc_time,
        lambda _: times.timestamp_literal(instant),
    )
    assert actual == [(instant.replace(tzinfo=None),) * 2]


def test_snapshot_time_truncates_toward_zero(spark):
    actual = evaluate(
        spark, [1999, -1500, -999, 2**63 - 1, None], pa.int64(), times.snapshot_time
    )
    second = timedelta(seconds=1)
    assert actual == [(EPOCH + second,), (EPOCH - second,), (EPOCH,), (None,), (None,)]


def make_mutated_json() -> list[str]:
    """Return JSON edge cases plus fuzzed JSON with one or two characters inserted, replaced or deleted."""
    rng = random.Random(0)
    valid_json = json.dumps(
        {"a": -1.50e-3, "b": ['x \\" :1.5,', 10, None, True, {"c": 0.25}], "": "é"}
    )
    payloads = [
        valid_json,
        *MALFORMED_PAYLOADS,
        "NaN",
        "1]",
        "1,2]}",
        '{"a":1}]}',
        "﻿{}",
        "{1.5:2.5}",
        "1 2",
    ]
    for _ in range(4000):
        payload = valid_json
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(payload) + 1)
            char = rng.choice([*"{}[],:\"\\' \t0.e-+/", ""])
            payload = payload[:index] + char + payload[index + rng.randint(0, 1) :]
        payloads.append(payload)
    return payloads


def test_strict_parsing_matches_python_on_fuzzed_json(spark):
    payloads = make_mutated_json()
    actual = evaluate(
        spark,
        payloads,
        pa.string(),
        strict.is_json,
        lambda x: strict.parse_object(
            strict.quote_fractions(x), "a string"
        ).isNotNull(),
        strict.compact,
        strict.is_regular_json,
    )
    assert actual[0][-1]
    for payload, (is_valid, is_object, compacted, is_regular) in zip(payloads, actual):
        assert is_valid or not is_regular, payload
        parsed = parse_strict_json(payload)
        assert (is_valid, is_object) == (
            parsed is not INVALID_JSON,
            isinstance(parsed, dict),
        ), payload
        assert not is_valid or parse_strict_json(compacted) == parsed


def test_json_regexes_handle_large_payloads(spark):
    content = {"list": ['\\"' * 50_000, *range(100_000)], "a": 1.5}
    [(fraction, compacted)] = evaluate(
        spark,
        [json.dumps(content)],
        pa.string(),
        lambda x: strict.parse_object(strict.quote_fractions(x), "a string")["a"],
        strict.compact,
    )
    assert (fraction, compacted) == ("1.5", json.dumps(content, separators=(",", ":")))
