"""Salted many-to-one joins that distribute a hot key across all tasks.

Both joins are left joins. This also prevents Spark from broadcasting the large side, whose size it
tends to underestimate after column pruning.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_per_distinct_key(
    df: DataFrame,
    keys: Sequence[str],
    compute_fn: Callable[[DataFrame], DataFrame],
    spread_by: str,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Compute a result once per distinct key and join it to all rows with that key.

    `compute_fn` receives one row per key and adds columns, preserving the input columns. Rows whose
    key it drops get nulls. The join is salted with a hash of `spread_by`, a column that varies
    within a key. Results are replicated only to the salts a key has, so rare keys add no overhead.

    Finding the keys takes an extra pass. `keys_df` can supply a cheaper DataFrame for it, which
    must contain every combination of keys and `spread_by` in `df`.
    """
    salt = pmod(xxhash64(spread_by), lit(get_shuffle_partitions(df)))
    source_df = df if keys_df is None else keys_df
    distinct_keys = source_df.groupBy(*keys).agg(collect_set(salt).alias("_salt"))
    results_df = compute_fn(distinct_keys).withColumn("_salt", explode("_salt"))
    return (
        df.withColumn("_salt", salt)
        .join(results_df, [*keys, "_salt"], "left")
        .drop("_salt")
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Perform a salted left join to a lookup table of any size with one row per key."""
    return compute_per_distinct_key(
        df,
        keys,
        lambda distinct_keys: distinct_keys.join(lookup_df, [*keys]),
        spread_by,
        keys_df,
    )
