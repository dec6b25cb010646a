"""Trend and momentum indicators (EMA and RSI) for charting.

Indicators update once per quote. Gaps and day boundaries neither reset nor reweight them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lag, lit, when

from tickloom.operators.neighbours import with_row_window_columns
from tickloom.operators.recurrence import SmoothingSpec, compute_emas
from tickloom.plans.quotes import quotes_of
from tickloom.sources.datasets import stored_quotes

FAST_SPAN = 12
SLOW_SPAN = 26
STRENGTH_SPAN = 14

# Smoothed movement far below the stored price precision is just the decayed tail of old changes.
_MOVEMENT_EPSILON = 1e-12


def compute_trend_emas(
    quotes: DataFrame, fast_span: int = FAST_SPAN, slow_span: int = SLOW_SPAN
) -> DataFrame:
    """Compute `ema_fast` and `ema_slow` at each quote, with smoothing factor 2 / (span + 1)."""
    return compute_emas(
        quotes,
        ["id"],
        ema_fast=SmoothingSpec(col("priceUsd"), 2 / (fast_span + 1)),
        ema_slow=SmoothingSpec(col("priceUsd"), 2 / (slow_span + 1)),
    )


def compute_rsi(quotes: DataFrame, span: int = STRENGTH_SPAN) -> DataFrame:
    """Compute RSI (`strength`) and smoothed USD `rise` and `fall` after an asset's first quote."""
    with_prev = with_row_window_columns(
        quotes, ["id"], lambda w: {"was": lag("priceUsd").over(w)}
    )
    price_change = (col("priceUsd") - col("was")).cast("double")
    smoothed = compute_emas(
        with_prev.filter("was IS NOT NULL"),
        ["id"],
        rise=SmoothingSpec(greatest(price_change, lit(0.0)), 1 / span),
        fall=SmoothingSpec(greatest(-price_change, lit(0.0)), 1 / span),
    )
    movement = col("rise") + col("fall")
    return smoothed.withColumn(
        "strength", when(movement > _MOVEMENT_EPSILON, 100 * col("rise") / movement)
    )


def ema_trend(
    spark: SparkSession,
    data_dir: str,
    fast_span: int = FAST_SPAN,
    slow_span: int = SLOW_SPAN,
) -> DataFrame:
    """Compute fast and slow exponential moving averages of each asset's price at every quote.

    Both are seeded with the asset's first price and cover its full history. The fast EMA is above
    the slow EMA during an uptrend.
    """
    return compute_trend_emas(
        quotes_of(stored_quotes(spark, data_dir)), fast_span, slow_span
    )


def relative_strength(
    spark: SparkSession, data_dir: str, span: int = STRENGTH_SPAN
) -> DataFrame:
    """Compute Wilder's relative strength index per quote: gains as a share of recent movement.

    RSI ranges from 0 to 100; above 70 is commonly considered overbought, and below 30 oversold.
    Smoothing is seeded with the asset's first price change. RSI is null when the price stays flat.
    """
    return compute_rsi(quotes_of(stored_quotes(spark, data_dir)), span)
