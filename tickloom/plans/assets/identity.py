"""Find asset ids that share a symbol or explorer link, which can cause their data to be mixed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, size, sort_array, when

from tickloom.operators.components import find_connected_components
from tickloom.operators.narrowing import prefilter_by_keys
from tickloom.operators.salting import salted_lookup_join
from tickloom.schema import EXPLORER_PLACEHOLDER
from tickloom.sources.datasets import stored_quotes
from tickloom.sources.workspace import checkpoint_rows


def find_shared_symbols(store: DataFrame) -> DataFrame:
    """Return symbols used by multiple `ids`, with the number of snapshots in which they overlap.

    The id list is collected from distinct (symbol, id) pairs, so its size depends on the number of
    ids rather than the number of rows.
    """
    valid_rows = store.filter("id IS NOT NULL AND symbol != ''")
    shared_symbols = checkpoint_rows(
        valid_rows.select("symbol", "id")
        .distinct()
        .groupBy("symbol")
        .agg(sort_array(collect_list("id")).alias("ids"))
        .filter(size("ids") > 1)
    )
    overlaps = (
        prefilter_by_keys(valid_rows, shared_symbols.select("symbol"))
        .groupBy("symbol", "timestamp")
        .agg((F.min("id") != F.max("id")).alias("shared"))
        .groupBy("symbol")
        .agg(count(when(col("shared"), col("timestamp"))).alias("shared_snapshots"))
    )
    return shared_symbols.join(overlaps, "symbol")


def find_identity_groups(store: DataFrame) -> DataFrame:
    """Group ids into connected components by shared symbol or explorer link.

    Each id is linked only to the minimum id sharing a label, to avoid generating all pairs.
    """
    valid_rows = store.filter("id IS NOT NULL")
    labels = checkpoint_rows(valid_rows.select("id", "symbol", "explorer").distinct())
    unpivoted = labels.unpivot("id", ["symbol", "explorer"], "kind", "label").filter(
        (col("label") != "")
        & ~((col("kind") == "explorer") & (col("label") == EXPLORER_PLACEHOLDER))
    )
    min_ids = unpivoted.groupBy("kind", "label").agg(F.min("id").alias("first_user"))
    edges = salted_lookup_join(unpivoted, min_ids, ["kind", "label"], spread_by="id")
    return find_connected_components(
        labels.select("id").distinct(), edges.select("id", "first_user")
    )


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return symbols that map to multiple assets, whose data the dashboard would mix.

    The dashboard filters by symbol rather than id. If `shared_snapshots` is 0, the symbol was only
    reassigned from one asset to another; otherwise the chart averages different assets.
    """
    return find_shared_symbols(stored_quotes(spark, data_dir))


def asset_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that are related through renames, migrations or shared symbols.

    Two ids are linked if they ever had the same symbol or explorer link, ignoring empty and
    placeholder values. Returns one row per id with its group's minimum id and size. An unlinked id
    forms a singleton group.
    """
    return find_identity_groups(stored_quotes(spark, data_dir))
