"""Type 2 slowly changing dimension (SCD2) of each asset's symbol, name and explorer link."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lead

from tickloom.operators.neighbours import with_row_window_columns
from tickloom.operators.running import with_series_running_aggregates, running_count
from tickloom.operators.runs import equal_runs
from tickloom.plans.quotes import deduplicate_quotes
from tickloom.sources.datasets import stored_quotes
from tickloom.sources.tables import write_new_table
from tickloom.sources.workspace import checkpoint_rows, resolve_work_folder

_LABEL_COLUMNS = ("symbol", "name", "explorer")


def build_label_history(store: DataFrame) -> DataFrame:
    """Return one row per consecutive period in which an asset's labels were unchanged.

    Reverting to earlier labels creates a new version. A version is valid from its first snapshot
    until the next version starts; the current version has a null `valid_to`.
    """
    labelled_rows = store.filter("symbol IS NOT NULL AND name IS NOT NULL")
    deduplicated = deduplicate_quotes(labelled_rows, *_LABEL_COLUMNS, by_day=True)
    runs = equal_runs(deduplicated, ["id"], _LABEL_COLUMNS).withColumnRenamed(
        "run_start", "timestamp"
    )
    # Labels can change in every snapshot, so process the versions as a full-size time series too.
    numbered = with_series_running_aggregates(
        checkpoint_rows(runs), ["id"], ["timestamp"], number=running_count()
    )
    versions = with_row_window_columns(
        numbered, ["id"], lambda window: {"valid_to": lead("timestamp").over(window)}
    )
    return versions.select(
        "id",
        col("number").cast("int").alias("version_no"),
        *_LABEL_COLUMNS,
        col("timestamp").alias("valid_from"),
        "valid_to",
        col("length").alias("snapshots"),
    )


def asset_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the version history of each asset's symbol, name and explorer link.

    The table is written to `history` in the work folder. `valid_from` is inclusive and `valid_to`
    is exclusive, which supports point-in-time lookups of a quote's labels. Rows with a null symbol
    or name are skipped and do not close a version.
    """
    path = f"{resolve_work_folder(spark, 'asset_history', work_dir)}/history"
    return write_new_table(build_label_history(stored_quotes(spark, data_dir)), path)
