"""Detection of USD-pegged assets and their depeg events."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date, when

from tickloom.operators.narrowing import prefilter_by_keys
from tickloom.operators.running import with_series_running_aggregates, running_max
from tickloom.plans.quotes import quotes_of
from tickloom.sources.datasets import stored_quotes
from tickloom.sources.workspace import checkpoint_rows

PEG_BAND = Decimal("0.005")

_MIN_PEGGED_PERCENT = 90


def _is_on_peg(band: Decimal) -> Column:
    return col("priceUsd").between(1 - band, 1 + band)


def _select_pegged_quotes(quotes: DataFrame, band: Decimal) -> DataFrame:
    """Return the quotes of assets that meet `_MIN_PEGGED_PERCENT`, with an `on_peg` flag."""
    flagged = quotes.withColumns(
        {"day": to_date("timestamp"), "on_peg": _is_on_peg(band)}
    )
    partitioned = flagged.filter("day IS NOT NULL").repartition("id", "day")

    window = Window.partitionBy("id")
    n_on_peg = F.sum(count_if("on_peg")).over(window)
    n_quotes = F.sum(count("priceUsd")).over(window)
    asset_days = partitioned.groupBy("id", "day").agg(
        (100 * n_on_peg >= _MIN_PEGGED_PERCENT * n_quotes).alias("pegged")
    )
    return partitioned.join(
        asset_days.filter("pegged").hint("shuffle_hash"), ["id", "day"]
    )


def find_peg_breaks(quotes: DataFrame, band: Decimal = PEG_BAND) -> DataFrame:
    """Return one row per run of consecutive off-peg quotes for each pegged asset.

    The preceding on-peg timestamp is the group key for a run and the quote that ends it.
    """
    on_peg, ts = col("on_peg"), col("timestamp")
    last_on_peg = running_max(when(on_peg, ts), inclusive=False)
    pegged_quotes = checkpoint_rows(_select_pegged_quotes(quotes, band))
    off_peg_ts = when(~on_peg, ts)
    off_peg_price = when(~on_peg, col("priceUsd"))
    return (
        with_series_running_aggregates(
            pegged_quotes, ["id"], ["timestamp"], last_held=last_on_peg
        )
        .groupBy("id", "last_held")
        .agg(
            F.min(off_peg_ts).alias("break_start"),
            F.max(when(on_peg, ts)).alias("restored_at"),
            count(off_peg_ts).alias("quotes"),
            F.min(off_peg_price).alias("low_price"),
            F.max(off_peg_price).alias("high_price"),
        )
        .filter("quotes > 0")
        .drop("last_held")
    )


def peg_breaks(
    spark: SparkSession, data_dir: str, band: Decimal = PEG_BAND
) -> DataFrame:
    """Find periods when a USD-pegged asset deviated by more than `band` (default: half a cent).

    The feed does not identify pegged assets, so an asset is treated as pegged if at least 90% of
    its quotes are within `band` of 1 USD. `restored_at` is the time of the first quote back inside
    the band, or null if the break is ongoing.
    """
    store = stored_quotes(spark, data_dir)
    candidate_ids = store.filter(_is_on_peg(band)).select("id")
    return find_peg_breaks(quotes_of(prefilter_by_keys(store, candidate_ids)), band)
