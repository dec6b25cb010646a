"""Connected components of a graph of any size.

Each task first contracts its own edges into stars. These are merged by the alternating large-star
and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows only logarithmically with path length.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from tickloom.operators.salting import salted_lookup_join
from tickloom.sources.workspace import checkpoint_rows

EDGE_SCHEMA = "node string, root string"

_BATCHES_PER_CONTRACTION = 50


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the labels after adding edges. A label is the smallest index in a node's component."""
    labels = labels.copy()
    while (labels[left] != labels[right]).any():
        endpoint_labels = labels[left], labels[right]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def build_star_edges(nodes: np.ndarray, labels: np.ndarray) -> pd.DataFrame:
    """Build an edge from each node to its component's root, excluding self-loops."""
    is_child = labels != np.arange(len(nodes))
    return pd.DataFrame({"node": nodes[is_child], "root": nodes[labels[is_child]]})


def _contract_edge_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        endpoints = pd.concat(chunk)[["node", "root"]].to_numpy()
        nodes, codes = np.unique(endpoints.ravel(), return_inverse=True)
        yield build_star_edges(
            nodes, merge_labels(np.arange(len(nodes)), codes[0::2], codes[1::2])
        )


def _contract_edges(edges: DataFrame) -> DataFrame:
    return checkpoint_rows(
        edges.hint("rebalance", "root").mapInPandas(_contract_edge_batches, EDGE_SCHEMA)
    )


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    joined_df = salted_lookup_join(edges, min_roots, ["root"], spread_by="node")
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = salted_lookup_join(
        edges, _get_min_roots(edges), ["node"], spread_by="root"
    )
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined_df.select(child.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n")
    )
    return degrees.where("has_root = 1 AND n > 1").isEmpty()


def find_connected_components(ids: DataFrame, raw_edges: DataFrame) -> DataFrame:
    """Assign each distinct `id` a `group_id` (its component's smallest id) and a `group_size`.

    `raw_edges` has two id columns. Edges are undirected and may contain duplicates.
    """
    endpoint_cols = raw_edges.columns
    edges = raw_edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = _contract_edges(edges.where("node != root"))
    while not _is_star_forest(edges):
        edges = _contract_edges(_small_star(checkpoint_rows(_large_star(edges))))

    sizes = edges.groupBy("root").agg((count("*") + 1).alias("size"))
    members = salted_lookup_join(
        edges, sizes, ["root"], spread_by="node"
    ).withColumnRenamed("node", "id")
    components = members.unionByName(sizes.withColumn("id", col("root")))
    return ids.join(components, "id", "left").select(
        "id",
        coalesce("root", "id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )
