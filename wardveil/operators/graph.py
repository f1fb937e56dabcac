"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
Each iteration merges every node into the neighbor with the lowest random priority, removing a
constant fraction of the nodes regardless of graph topology. A chain of n nodes therefore takes
O(log n) iterations, the edge count never grows, and fully contracted components need no more work.

This implementation considers all nodes reachable through a task's edges, not just direct neighbors.
This acts as a partial aggregation and avoids a long tail of iterations over very few edges.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardveil.operators.joins import lookup_join
from wardveil.sources.scratch import Scratch

# Arrow batches that a task processes together: one million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 100
_EDGES_PER_TASK = 1_000_000


def build_star_edges(
    memberships: DataFrame, node_col: str, key_cols: list[str]
) -> DataFrame:
    """Build edges ``(a, b)`` linking all nodes that share a key to that key's minimum node.

    This produces one edge per membership rather than one per pair, regardless of group size.
    """
    hubs = (
        memberships.groupBy(*key_cols)
        .agg(F.min(node_col).alias("a"), F.max(node_col).alias("_last"))
        .filter(F.col("a") != F.col("_last"))
    )
    joined_df = lookup_join(
        memberships, hubs.drop("_last"), key_cols, node_col, "inner"
    )
    return joined_df.select("a", F.col(node_col).alias("b"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered_edges.filter(F.col("a") != F.col("b")).distinct()


def _compute_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its merge target, which is either itself or a connected node."""

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run a vectorized union-find with nodes indexed in priority order.

        Each edge attaches its higher-indexed root to its lower-indexed root. Paths are then
        compressed and edges relabeled with the new roots, until no edge connects distinct roots.
        """
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            a, b, *priorities = (
                column.to_numpy() for column in pa.Table.from_batches(chunk)
            )
            _, first_indices, ranks = np.unique(
                np.hstack(priorities), return_index=True, return_inverse=True
            )
            nodes = np.hstack([a, b])[first_indices]
            endpoints = ranks.reshape(2, -1)
            parents = np.arange(len(nodes))
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
                while (parents != parents[parents]).any():
                    parents = parents[parents]
                endpoints = parents[endpoints]
            yield pa.record_batch({"node": nodes, "winner": nodes[parents]})

    # For a fixed seed this hash is a bijection on bigints, so priorities never tie.
    def priority(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    # Coalesce into larger partitions so that each task can contract more of the graph.
    candidates = (
        edges.coalesce(edges.count() // _EDGES_PER_TASK + 1)
        .withColumns({"of_a": priority("a"), "of_b": priority("b")})
        .mapInArrow(find_local_roots, "node bigint, winner bigint")
    )
    return candidates.groupBy("node").agg(
        F.min_by("winner", priority("winner")).alias("component")
    )


def _relabel_nodes(
    df: DataFrame, columns: list[str], merge_targets: DataFrame
) -> DataFrame:
    """Replace the node ids in the given columns with their merge targets."""
    result = df.withColumn("_row", F.xxhash64(*df.columns))
    for column in columns:
        lookup_df = merge_targets.select(
            F.col("node").alias(column), F.col("component").alias("_merged")
        )
        joined_df = lookup_join(result, lookup_df, column, "_row", hot_in=df)
        result = joined_df.withColumn(column, F.coalesce("_merged", column)).drop(
            "_merged"
        )
    return result.drop("_row")


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``component`` id of every ``node`` that is connected to another node.

    ``edges`` must have bigint columns ``a`` and ``b``. A component's id is one of its node ids.
    """
    edges = scratch.keep(_normalize_edges(edges))
    merge_history = []
    for seed in count():
        merge_targets = scratch.keep(_compute_merge_targets(edges, seed))
        merge_history.append(merge_targets)
        edges = scratch.keep(
            _normalize_edges(_relabel_nodes(edges, ["a", "b"], merge_targets))
        )
        if edges.isEmpty():
            break

    components = merge_history.pop()
    while merge_history:
        components = scratch.keep(
            _relabel_nodes(merge_history.pop(), ["component"], components)
        )
    return components
