"""Prefilter rows at the scan to avoid shuffling rows that a job would discard later."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from tickloom.sources.workspace import checkpoint_rows

MAX_BROADCAST_KEYS = 1_000_000


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return a superset of the rows that match `keys_df` on its columns.

    Up to `max_keys` keys are broadcast as 8-byte hashes. Above that limit, all rows are returned.
    This is only an optimisation, so callers must not rely on it for correctness.
    """
    key_hash = xxhash64(*keys_df.columns)
    hashes_df = checkpoint_rows(keys_df.select(key_hash.alias("_wanted")).distinct())
    if hashes_df.count() > max_keys:
        return df
    return df.join(broadcast(hashes_df), key_hash == col("_wanted"), "semi")
