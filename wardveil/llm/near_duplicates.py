"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

1. Remove exact duplicates before any other shuffle.
2. Compute each text's TF-IDF vector and MinHash signature, and band the signature into LSH buckets.
   Skip texts with too much weight on unique shingles to reach the similarity threshold.
3. Compare each bucket's members with a single pivot. This takes linear time and fully resolves a
   bucket of near duplicates, regardless of its size.
4. Compare members that do not match the pivot with the rest of their bucket, so no candidate is
   missed. Comparisons run in bounded-size tiles that emit a spanning forest instead of all pairs.
5. Form clusters from the connected components of the verified edges.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardveil.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    segment_ids,
    to_binary_array,
    to_list_array,
)
from wardveil.llm.corpus import (
    KEY,
    KeyedCorpus,
    Workspace,
    fingerprint,
    key_columns,
    text_or_empty,
)
from wardveil.llm.tfidf import (
    TfidfVectors,
    TfidfWeighting,
    deduplicate_texts,
    map_vectors,
)
from wardveil.llm.weighted_sampling import WeightedSampler
from wardveil.operators.graph import connected_components
from wardveil.operators.joins import lookup_join

# Approximate number of shingles per tile side, and the fixed overhead per text in shingles.
_TILE_LOAD = 100_000
_TEXT_LOAD = 200

# Weights are single-precision, so allow for rounding to match pairs exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-7

_SKETCH_SCHEMA = (
    "node bigint, total double, shared double, load bigint, buckets array<bigint>,"
    " shingles binary, weights binary"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, weighting and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` has a false negative probability of ``(1 - s ** rows) ** bands``.
    With the defaults, this is below 1 in 10,000 at the threshold.
    """

    threshold: float = 0.8
    weighting: TfidfWeighting = TfidfWeighting()
    bands: int = 24
    rows: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.bands, self.rows) < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and bands and rows be at least 1"
            )


def _build_sketches(
    texts: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Compute LSH buckets, weights and shared shingles for each text that could have a match."""
    sampler = WeightedSampler(config.bands, config.rows)
    threshold = config.threshold - _ROUNDING_TOLERANCE

    def sketch_batch(nodes: np.ndarray, vectors: TfidfVectors) -> pa.Table:
        text_ids = segment_ids(vectors.bounds)
        total = np.bincount(text_ids, vectors.weights, len(nodes))
        shared = np.bincount(text_ids, vectors.weights * vectors.shared, len(nodes))
        is_candidate = (shared > 0) & (shared >= threshold * total)
        buckets = np.empty((is_candidate.sum(), sampler.bands), np.int64)
        for row, text_id in enumerate(np.flatnonzero(is_candidate)):
            span = slice(*vectors.bounds[text_id : text_id + 2])
            buckets[row] = sampler.buckets(
                vectors.shingles[span], vectors.weights[span]
            )
        shingle_mask = vectors.shared & is_candidate[text_ids]
        sizes = np.bincount(text_ids[shingle_mask], minlength=len(nodes))[is_candidate]
        return pa.table(
            {
                "node": nodes[is_candidate],
                "total": pa.array(total[is_candidate], pa.float64()),
                "shared": pa.array(shared[is_candidate], pa.float64()),
                "load": sizes + _TEXT_LOAD,
                "buckets": to_list_array(
                    buckets.ravel(), np.arange(len(buckets) + 1) * sampler.bands
                ),
                "shingles": to_binary_array(
                    vectors.shingles[shingle_mask], lengths_to_offsets(sizes)
                ),
                "weights": to_binary_array(
                    vectors.weights[shingle_mask], lengths_to_offsets(sizes)
                ),
            }
        )

    return map_vectors(texts, sketch_batch, _SKETCH_SCHEMA, config.weighting, workspace)


def _find_spanning_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return edges from each probe to similar texts in the tile, skipping any already connected."""
    nodes, total, shared = (
        tile[name].to_numpy() for name in ("node", "total", "shared")
    )
    shingles, offsets = from_binary_array(tile["shingles"], np.uint64)
    weights, _ = from_binary_array(tile["weights"], np.float32)
    vocab, shingle_ids = np.unique(shingles, return_inverse=True)
    components, edges = np.arange(len(nodes)), []
    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        min_overlap = (total + total[probe]) * threshold / (1 + threshold)
        is_candidate = (components != components[probe]) & (
            np.minimum(shared, shared[probe]) >= min_overlap
        )
        if not is_candidate.any():
            continue
        span = slice(*offsets[probe : probe + 2])
        probe_vector = np.zeros(len(vocab), np.float32)
        probe_vector[shingle_ids[span]] = weights[span]
        overlap = np.add.reduceat(
            np.minimum(probe_vector[shingle_ids], weights), offsets[:-1], dtype=float
        )
        matches = np.flatnonzero(is_candidate & (overlap >= min_overlap))
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        components[np.isin(components, matched_components)] = components[probe]
        edges += [(probe, other) for other in matches[first_indices]]
    endpoints = nodes[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _verify_candidate_edges(
    members: DataFrame, sketches: DataFrame, threshold: float, workspace: Workspace
) -> DataFrame:
    """Compare each ``group``'s probes with all its members and return edges with ``a`` as probe.

    Probes are hashed into the first blocks of their group and other members into the remaining
    blocks. A tile is a pair of blocks, at least one of which contains probes.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("load")).otherwise(0)) / _TILE_LOAD)

    members = workspace.keep(members)
    is_probe = F.col("probe")
    block_counts = workspace.keep(
        members.groupBy("group")
        .agg(
            count_blocks(is_probe).alias("probing"),
            count_blocks(~is_probe).alias("other"),
            F.count("*").alias("n"),
        )
        .filter("probing > 0 and n > 1")
    )
    probe_blocks = F.col("probing")
    other_blocks = F.col("other")
    node_hash = F.xxhash64("node")
    block = F.when(is_probe, F.pmod(node_hash, probe_blocks)).otherwise(
        probe_blocks + F.pmod(node_hash, other_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_probe, probe_blocks + other_blocks).otherwise(probe_blocks) - 1,
    )
    tile_assignments = (
        lookup_join(members, block_counts, "group", "node", "inner")
        .withColumn("partner", F.explode(paired_blocks))
        .filter((F.col("partner") != block) | (probe_blocks + other_blocks == 1))
        .select(
            "group",
            F.least(block, "partner").alias("row"),
            F.greatest(block, "partner").alias("column"),
            "node",
            "probe",
        )
    )
    vectors = sketches.select("node", "total", "shared", "shingles", "weights")
    tiles = tile_assignments.join(vectors, "node").groupBy("group", "row", "column")
    return workspace.keep(
        tiles.applyInArrow(
            lambda tile: _find_spanning_edges(tile, threshold), "a bigint, b bigint"
        )
    )


def _find_similarity_edges(
    sketches: DataFrame, threshold: float, workspace: Workspace
) -> DataFrame:
    """Return edges that connect, directly or transitively, all similar texts sharing a bucket."""
    bucket = F.explode("buckets").alias("bucket")
    members = sketches.select(bucket, "node", "total", "shared", "load")
    # The text with the lowest fraction of weight on unique shingles is most likely the original.
    pivot = F.min_by(
        F.struct("node", "load"), F.expr("struct((total - shared) / total, node)")
    )
    buckets = workspace.keep(
        members.groupBy("bucket")
        .agg(
            pivot.alias("pivot"),
            F.min("total").alias("lightest"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    pivot_pairs = workspace.keep(
        lookup_join(members, buckets, "bucket", "node", "inner").filter(
            "node != pivot.node"
        )
    )

    endpoints = F.inline(F.array("pivot", F.struct("node", "load")))
    pivot_groups = pivot_pairs.select(
        F.col("pivot.node").alias("group"), endpoints
    ).distinct()
    pivot_edges = _verify_candidate_edges(
        pivot_groups.withColumn("probe", F.col("node") == F.col("group")),
        sketches,
        threshold,
        workspace,
    )

    # Prune texts that cannot reach the threshold even against the bucket's lowest-weight member.
    is_candidate = F.col("shared") >= (
        F.col("total") + F.col("lightest")
    ) * threshold / (1 + threshold)
    remaining = (
        pivot_pairs.filter((F.col("n") > 2) & is_candidate)
        .join(pivot_edges, F.expr("a = pivot.node and b = node"), "left")
        .select(
            F.col("bucket").alias("group"), "node", "load", F.isnull("a").alias("probe")
        )
    )
    return pivot_edges.union(
        _verify_candidate_edges(remaining, sketches, threshold, workspace)
    )


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``component``, and each component's ``first`` row and ``class_size``."""
    spark = docs.sparkSession
    result_workspace = Workspace(docs.sparkSession)
    with Workspace(spark) as workspace:
        with Workspace(spark) as tfidf_workspace:
            texts = deduplicate_texts(docs, tfidf_workspace)
            nodes = workspace.keep(texts.select("digest", "node"))
            sketches = workspace.keep(_build_sketches(texts, config, tfidf_workspace))
        edges = _find_similarity_edges(
            sketches, config.threshold - _ROUNDING_TOLERANCE, workspace
        )
        components = nodes.join(
            connected_components(edges, workspace), "node", "left"
        ).select("digest", F.coalesce("component", "node").alias("component"))
        digest = fingerprint(text_or_empty()).alias("digest")
        rows = workspace.keep(docs.select("doc_id", *key_columns(), digest))
        rows = result_workspace.keep(
            lookup_join(rows, components, "digest", KEY).drop("digest")
        )
    canonical = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *KEY))
    clusters = rows.groupBy("component").agg(
        canonical.alias("first"), F.count("*").alias("class_size")
    )
    return rows, clusters


def find_near_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``class_id`` and ``class_size``.

    Documents share a cluster if they are transitively connected by pairs whose weighted Jaccard
    similarity meets the threshold. ``class_id`` is the smallest id in the cluster, and is null only
    if all its ids are null. A text shorter than the shingle size is treated as a single shingle.
    Texts without words match only exact duplicates, and null text is treated as empty. Duplicate
    rows are clustered together and all returned. Other columns are ignored, and empty input
    produces empty output.
    """
    rows, clusters = _cluster_documents(docs, config)
    return lookup_join(rows, clusters, "component", KEY).select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each cluster, preserving all columns.

    Null ids sort last. Ties, including duplicate rows, are broken deterministically.
    """
    _, clusters = _cluster_documents(docs, config)
    corpus = KeyedCorpus(docs)
    return corpus.restore(
        corpus.one_per_key().join(clusters.select("first.*"), KEY, "left_semi")
    )
