"""Backtest of a breakout strategy against buy-and-hold over each asset's full history.

The position depends on all earlier signals, but has only two states: cash or holding. Each history
is therefore split into blocks, simulated in parallel from both initial states, and then chained.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    expr,
    max_by,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.functions.numbers import to_ticks
from tickloom.operators.running import with_series_running_aggregates, running_count
from tickloom.plans.quotes import quotes_of
from tickloom.sources.datasets import stored_quotes

LOOKBACKS = (12, 48, 288)

_BLOCK_QUOTES = 200_000
_OUTCOME_TYPE = pa.struct(
    {"holding": pa.bool_(), "purchases": pa.int64(), "growth": pa.float64()}
)
_BLOCK_SCHEMA = pa.schema(
    {"id": pa.string(), "block": pa.int64(), "lookback": pa.int32()}
    | dict.fromkeys(["first", "last"], pa.float64())
    | dict.fromkeys(["from_cash", "from_holding"], _OUTCOME_TYPE)
)


def _simulate_orders(
    orders: pd.Series, gross_returns: np.ndarray, initially_holding: bool
) -> dict:
    """Simulate orders (1 = buy, 0 = sell) against quote-to-quote gross returns."""
    held_after = orders.ffill().fillna(float(initially_holding)).to_numpy() == 1
    held_before = np.r_[initially_holding, held_after[:-1]]
    purchases = int((held_after & ~held_before).sum())
    growth = float(gross_returns[held_before].prod())
    return {"holding": bool(held_after[-1]), "purchases": purchases, "growth": growth}


def _backtest_block(lookbacks: Sequence[int], quotes: pa.Table) -> pa.Table:
    quotes = quotes.sort_by("number")
    in_block = quotes["is_own"].to_numpy()
    prices = quotes["ticks"].to_numpy()
    if not in_block.any():
        return _BLOCK_SCHEMA.empty_table()
    gross_returns = (prices / np.r_[prices[0], prices[:-1]])[in_block]
    # Dense ranks keep comparisons exact even when prices exceed double precision.
    ranks = pd.Series(
        pc.rank(quotes["priceUsd"], tiebreaker="dense").to_numpy(), dtype=float
    )
    block_key = {name: quotes[name][0].as_py() for name in ("id", "block")}
    rows = []
    for lookback in lookbacks:
        window = ranks.shift().rolling(lookback)
        signals = np.select(
            [ranks > window.max(), ranks < window.min()], [1, 0], np.nan
        )
        orders = pd.Series(signals).shift()[in_block]
        rows.append(
            block_key
            | {"lookback": lookback, "first": prices[0], "last": prices[-1]}
            | {"from_cash": _simulate_orders(orders, gross_returns, False)}
            | {"from_holding": _simulate_orders(orders, gross_returns, True)}
        )
    return pa.Table.from_pylist(rows, _BLOCK_SCHEMA)


def _chain_block_outcome(so_far: Column, block: Column) -> Column:
    outcome = when(so_far["holding"], block["from_holding"]).otherwise(
        block["from_cash"]
    )
    return struct(
        outcome["holding"].alias("holding"),
        (so_far["purchases"] + outcome["purchases"]).alias("purchases"),
        (so_far["growth"] * outcome["growth"]).alias("growth"),
    )


def backtest(
    quotes: DataFrame,
    lookbacks: Sequence[int] = LOOKBACKS,
    block_quotes: int = _BLOCK_QUOTES,
) -> DataFrame:
    """Compute `purchases`, strategy `growth` and benchmark `hold_growth` per asset and lookback."""
    lookbacks = sorted(set(lookbacks))

    def process_block(block: pa.Table) -> pa.Table:
        return _backtest_block(lookbacks, block)

    numbered = with_series_running_aggregates(
        quotes, ["id"], ["timestamp"], number=running_count()
    )
    # Copy preceding quotes into each block as warm-up for the signal executed at its first quote.
    source_block, last_block = (
        expr(f"(number + {n}) div {block_quotes}") for n in (-1, lookbacks[-1])
    )
    block_results = (
        numbered.withColumn("block", explode(sequence(source_block, last_block)))
        .withColumns(
            {"is_own": col("block") == source_block, "ticks": to_ticks("priceUsd")}
        )
        .groupBy("id", "block")
        .applyInArrow(process_block, from_arrow_schema(_BLOCK_SCHEMA))
    )
    sorted_blocks = sort_array(
        collect_list(struct("block", "from_cash", "from_holding"))
    )
    initial_state = expr("struct(false AS holding, 0L AS purchases, 1D AS growth)")
    totals = block_results.groupBy("id", "lookback").agg(
        aggregate(sorted_blocks, initial_state, _chain_block_outcome).alias("total"),
        (max_by("last", "block") / min_by("first", "block")).alias("hold_growth"),
    )
    return totals.select(
        "id", "lookback", "total.purchases", "total.growth", "hold_growth"
    )


def breakout_backtest(
    spark: SparkSession, data_dir: str, lookbacks: Sequence[int] = LOOKBACKS
) -> DataFrame:
    """Backtest buying new highs and selling new lows against a buy-and-hold benchmark.

    A price above the previous `lookback` quotes is a buy signal; one below them all is a sell
    signal. Orders execute at the next quote, without fees. The portfolio starts in cash, and an
    open position is marked to market at the last quote. Price spikes are not filtered out.
    """
    return backtest(quotes_of(stored_quotes(spark, data_dir)), lookbacks)
