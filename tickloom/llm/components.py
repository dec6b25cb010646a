"""Compute connected components using only DataFrame operations.

Each iteration labels every node with the lowest-hashing node among itself and its neighbours, then
contracts nodes that share a label. This roughly halves a chain, so the iteration count is
logarithmic in its length (Łącki et al., "Connected Components at Scale via Local
Contractions", 2018). Self-loops are dropped before the next iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tickloom.llm.corpus import staged
from tickloom.operators.salting import salted_lookup_join

# A hub takes its neighbours' minimum label. Reusing the hash order propagates it to all of them next.
_STEPS_PER_ORDERING = 3


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    directions = [
        struct(col(a).alias("node"), col(b).alias("other")) for a, b in ("ab", "ba")
    ]
    return edges_df.select(inline(array(*directions)))


def _names(edges_df: DataFrame, iteration: int) -> DataFrame:
    seed = lit(iteration // _STEPS_PER_ORDERING)
    sort_keys = [
        struct(xxhash64(seed, c), col(c).alias("name")) for c in ("node", "other")
    ]
    return (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.min(least(*sort_keys))["name"].alias("component"))
    )


def _contract_edges(edges_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    endpoints_df = salted_lookup_join(
        _symmetrize_edges(edges_df), labels_df, ["node"], spread_by="other"
    )
    return endpoints_df.groupBy(least("node", "other"), greatest("node", "other")).agg(
        F.min("component").alias("a"), F.max("component").alias("b")
    )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    ordered_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return staged(ordered_df.filter("a != b").distinct(), "edges")


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Return each connected `node` with its `component`, identified by one of its member nodes.

    `raw_edges_df` has two node columns, in either order, and may contain duplicates. Self-loops and
    edges with a null endpoint are ignored. All joins are salted to handle high-degree nodes.
    """
    edges_df = _normalize_edges(raw_edges_df.toDF("a", "b"))
    label_dfs = []
    while not edges_df.isEmpty():
        label_dfs.append(staged(_names(edges_df, len(label_dfs)), "names"))
        edges_df = _normalize_edges(_contract_edges(edges_df, label_dfs[-1]))

    components_df = label_dfs.pop() if label_dfs else edges_df.toDF("node", "component")
    for labels_df in reversed(label_dfs):
        final_labels_df = components_df.toDF("component", "final")
        joined_df = salted_lookup_join(
            labels_df, final_labels_df, ["component"], spread_by="node"
        )
        components_df = joined_df.select(
            "node", coalesce("final", "component").alias("component")
        )
    return staged(components_df, "components") if label_dfs else components_df
