"""Impute the 24-hour volume-weighted average price (VWAP) where it was zero-filled."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    to_date,
    when,
)

from tickloom.defaults import TRAINING_CUTOFF
from tickloom.functions.numbers import ratio
from tickloom.plans.models.fitting import write_model_outputs, fit_linear
from tickloom.plans.quotes import quotes_of
from tickloom.sources.datasets import stored_quotes
from tickloom.sources.workspace import resolve_work_folder

_TYPICAL_CHANGE = 0.02


def _clipped_log(price_ratio: Column) -> Column:
    """Return the log of a price ratio, clipped so that outliers cannot distort the fit."""
    return log(least(greatest(price_ratio, lit(0.25)), lit(4.0)))


def estimate_vwap(quotes: DataFrame, cutoff: date) -> DataFrame:
    """Return a VWAP `estimate` for every quote outside the training set.

    VWAP is modelled as lying between the current price and the price 24 hours earlier, which is
    implied by the reported change. The interpolation coefficient is fitted on known VWAPs before
    the cutoff, down-weighting volatile days. `role` is `holdout` for later known values and
    `missing` for unknown ones.
    """
    has_vwap = col("vwap24Hr") > 0
    is_training = has_vwap & (to_date("timestamp") < cutoff)
    log_return = _clipped_log(1 + col("changePercent24Hr").cast("double") / 100)
    log_offset = fit_linear(
        quotes.filter(is_training),
        [log_return],
        _clipped_log(ratio("vwap24Hr", "priceUsd")),
        prior=[-0.5],
        weight=1 / (F.abs(log_return) + _TYPICAL_CHANGE),
    )
    return quotes.filter(~is_training).select(
        "id",
        "timestamp",
        when(has_vwap, "holdout").otherwise("missing").alias("role"),
        "vwap24Hr",
        (col("priceUsd") * exp(log_offset)).alias("estimate"),
        "priceUsd",
    )


def _median_holdout_error(estimate_col: str) -> Column:
    relative_error = F.abs(col(estimate_col).cast("double") / col("vwap24Hr") - 1)
    return percentile_approx(when(col("role") == "holdout", relative_error), 0.5)


def vwap_impute(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    work_dir: str | None = None,
) -> DataFrame:
    """Impute the 24-hour VWAP for quotes that were stored without one.

    Known values on or after `cutoff` are also estimated, as a holdout set. The median relative
    errors of the model and of a baseline that uses the current price are logged and written to
    `evaluation` in the work folder.
    """
    quotes = quotes_of(stored_quotes(spark, data_dir), "vwap24Hr", "changePercent24Hr")
    metrics = {
        "model_error": _median_holdout_error("estimate"),
        "baseline_error": _median_holdout_error("priceUsd"),
    }
    output_dir = resolve_work_folder(spark, "vwap_impute", work_dir)
    return write_model_outputs(estimate_vwap(quotes, cutoff), metrics, output_dir).drop(
        "priceUsd"
    )
