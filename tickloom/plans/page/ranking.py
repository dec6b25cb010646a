"""Build the rank table for the latest snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.defaults import PAGE_SIZE
from tickloom.functions.display import percent_text, price_text, sign_color
from tickloom.functions.numbers import percent_to_fraction
from tickloom.operators.picking import ascending_nulls_last, get_top_rows
from tickloom.plans.page.selection import select_newest_snapshot
from tickloom.sources.datasets import stored_quotes
from tickloom.sources.tables import write_new_table
from tickloom.sources.workspace import resolve_work_folder

RANK_COLUMNS = (
    "rank",
    "id",
    "name",
    "priceUsd",
    "changePercent24Hr",
    "volumeUsd24Hr",
    "vwap24Hr",
)

# Maps column names to their display headings.
HEADINGS = {
    "rank": "#",
    "name": "Name",
    "price_text": "Price USD",
    "change_text": "Change Percent 24Hr",
    "volume_text": "Volume USD 24Hr",
    "vwap_text": "VWAP 24Hr",
}


def format_top_ranked(
    snapshot: DataFrame, size: int = PAGE_SIZE, *extra_cols: str
) -> DataFrame:
    """Format a snapshot's top-ranked rows for display, with a colour for the price change."""
    top_rows = get_top_rows(snapshot, ascending_nulls_last("rank", "id", "_id"), size)
    change = col("changePercent24Hr")
    return top_rows.select(
        "position",
        "rank",
        "name",
        price_text(col("priceUsd")).alias("price_text"),
        percent_text(percent_to_fraction(change), separators=False).alias(
            "change_text"
        ),
        price_text(col("volumeUsd24Hr")).alias("volume_text"),
        price_text(col("vwap24Hr")).alias("vwap_text"),
        sign_color(change).alias("color"),
        *extra_cols,
    )


def rank_table(store: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Apply `format_top_ranked` to the store's latest snapshot."""
    return format_top_ranked(select_newest_snapshot(store), size)


def to_display_table(table: DataFrame) -> DataFrame:
    """Sort the output of `rank_table` by position and rename its columns to display headings."""
    return table.orderBy("position").withColumnsRenamed(HEADINGS)


def rank_report(
    spark: SparkSession,
    data_dir: str,
    size: int = PAGE_SIZE,
    work_dir: str | None = None,
) -> DataFrame:
    """Write the page's rank table with display headings and return its rows.

    The table holds the latest snapshot's first `size` rows (100 by default), ordered by rank, id
    and `_id`, including duplicates. It is written to `rank_table` in the work folder. The colour is
    red for a negative change, green for a positive change and black otherwise.
    """
    table = rank_table(stored_quotes(spark, data_dir), size)
    path = f"{resolve_work_folder(spark, 'rank_report', work_dir)}/rank_table"
    return write_new_table(to_display_table(table), path).toDF(*table.columns)
