"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots. Slot ``i`` maps to the point ``frac((i + 1) * golden ratio)`` and is
assigned to the source whose cumulative weight interval contains that point. Unlike random sampling,
this keeps every source within a few slots of its share in any part of the schedule, so each
training batch reflects the overall mix. Because a small source may have only a few slots, counts
are then reconciled: surplus slots are dropped, missing slots are appended, and each source's last
slot is truncated to meet its target.

Each source's documents are reshuffled for each epoch, concatenated and split into slot-sized
blocks. A source's ``r``-th slot holds its ``r``-th block. Ranks and offsets are prefix sums
partitioned into many small ranges, so even a very large source is never processed by a single task.
Only sizes are shuffled, and sources stay in a DataFrame, which scales to one source per web host.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardveil.functions.lists import array_literal
from wardveil.llm.corpus import (
    KEY,
    KeyedCorpus,
    Workspace,
    key_columns,
    shuffle_partitions,
    text_or_empty,
)
from wardveil.llm.words import NON_SPACE_PATTERN
from wardveil.operators.joins import lookup_join
from wardveil.operators.numbering import allocate_ids

Source = str | None

# Fractional part of the golden ratio in 64-bit fixed point. Keeps points exact for any slot count.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

_SLOTS_PER_TASK = 1_000_000

# Cells are hash-partitioned, so several are needed per partition to avoid skew.
_CELLS_PER_PARTITION = 16

# Maximum copies of a row per batch. Larger counts are split and distributed across tasks.
_BUNDLE_COPIES = 4096


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` is either a mapping from source to weight (unlisted sources are excluded) or a
    sequence cycled over the sources in code point order, nulls last. The mix contains ``volume``
    times the corpus word count and uses each document at most ``max_epochs`` times. Each slot holds
    ``block_words`` words, reduced if the mix would otherwise have fewer than ``min_slots`` slots.
    """

    weights: Mapping[Source, float] | Sequence[float] = (1,)
    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 2048
    min_slots: int = 1 << 15
    seed: int = 0
    source: str = "source"

    def __post_init__(self) -> None:
        if not self.weights or min(self.volume, *self.numbered_weights()) < 0:
            raise ValueError(
                "weights are needed, and neither they nor the volume may be negative"
            )
        if min(self.max_epochs, self.block_words, self.min_slots) < 1:
            raise ValueError("max_epochs, block_words and min_slots must be at least 1")

    def numbered_weights(self) -> list[Fraction]:
        """Return the weights indexed from 1, with a zero weight at index 0 for excluded sources."""
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        return [Fraction(weight) for weight in (0, *weights)]

    def weight_number(self, source: Column, rank: Column) -> Column:
        """Return the source's index into ``numbered_weights``. ``rank`` is 1-based."""
        if not isinstance(self.weights, Mapping):
            return ((rank - 1) % len(self.weights) + 1).cast("int")
        names = list(self.weights)
        null_index = names.index(None) + 1 if None in names else 0
        position = F.array_position(array_literal(names, "string"), source)
        return F.coalesce(position, F.lit(null_index)).cast("int")


@dataclass(frozen=True)
class MixPlan:
    """The slot schedule and per-document statistics of a mix.

    ``schedule`` lists the segments in each ``slot``, positioned by ``offset``: ``n_words`` words
    starting at ``first_word`` of ``doc_id``, in the given ``epoch`` of its ``source``.
    ``documents`` has one row per document: ``doc_id``, ``size``, its source's ``source_size`` and
    ``target``, and the number of words ``taken``, including repeats. Both include the row keys.
    """

    schedule: DataFrame
    documents: DataFrame


def compute_source_targets(
    sizes: DataFrame, config: MixConfig, workspace: Workspace
) -> DataFrame:
    """Add ``rank`` (by name) and ``target`` (in words) to each ``source``, ``source_size`` row.

    The shortfall from exhausted sources is redistributed by weight until no more are exhausted.
    Each iteration collects at most two rows per configured weight and uses exact fractions.
    """
    ranked = allocate_ids(sizes, "rank", [F.asc_nulls_last("source")], workspace)
    weight_index = config.weight_number(F.col("source"), F.col("rank"))
    weights = config.numbered_weights()
    capacity = config.max_epochs * F.col("source_size")
    words_per_weight = Fraction(0)
    while True:
        quotas = [float(words_per_weight * weight) for weight in weights]
        quota = F.get(array_literal(quotas, "double"), weight_index)
        groups = (
            ranked.groupBy(
                weight_index.alias("number"), (capacity < quota).alias("exhausted")
            )
            .agg(F.count("*").alias("sources"), F.sum("source_size").alias("size"))
            .collect()
        )
        target_words = Fraction(config.volume) * sum(group.size for group in groups)
        capped_words = config.max_epochs * sum(
            group.size for group in groups if group.exhausted
        )
        active_weight = sum(
            weights[group.number] * group.sources
            for group in groups
            if not group.exhausted
        )
        if (
            not active_weight
            or (target_words - capped_words) / active_weight <= words_per_weight
        ):
            return workspace.keep(
                ranked.withColumn("target", F.least(quota, capacity.cast("double")))
            )
        words_per_weight = (target_words - capped_words) / active_weight


def _with_exclusive_prefix_sum(
    rows: DataFrame, group_cols: list[str], amount: Column, stretch: Column, *order: str
) -> DataFrame:
    """Add ``amount`` and ``before``, its exclusive prefix sum within each group.

    Rows are ordered by the range bucket ``stretch``, then by the ``order`` columns.
    """
    rows = rows.withColumns({"amount": amount, "stretch": stretch})
    bucket_totals = rows.groupBy(*group_cols, "stretch").agg(
        F.sum("amount").alias("amount")
    )

    def sum_preceding(window: Window) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum("amount").over(frame) - F.col("amount")

    bucket_offset = sum_preceding(Window.partitionBy(*group_cols).orderBy("stretch"))
    local_offset = sum_preceding(
        Window.partitionBy(*group_cols, "stretch").orderBy(*order)
    )
    offsets = bucket_totals.select(
        *group_cols, "stretch", bucket_offset.alias("earlier")
    )
    return rows.join(offsets, [*group_cols, "stretch"]).withColumn(
        "before", F.col("earlier") + local_offset
    )


def _sample_slots(sources: DataFrame, n_sources: int, n_slots: int) -> DataFrame:
    """Assign a source to each position (``place``) in the golden-ratio sequence.

    Uses a binned range join: the cumulative range of ``blocks`` is split into equal-width cells,
    about one per source. Points are evenly distributed, so each has few join candidates on average.
    """
    spark = sources.sparkSession
    n_partitions = shuffle_partitions(sources.sparkSession)
    cell_width = n_slots // max(n_sources, _CELLS_PER_PARTITION * n_partitions) + 1
    cells = F.expr(f"sequence(before div {cell_width}, (end - 1) div {cell_width})")
    range_bucket = F.expr(f"rank div {n_sources // n_partitions + 1}")
    intervals = (
        _with_exclusive_prefix_sum(
            sources.filter("blocks > 0"), [], F.col("blocks"), range_bucket, "rank"
        )
        .withColumn("end", F.col("before") + F.col("blocks"))
        .select(
            "source_key",
            "words",
            "blocks",
            "before",
            "end",
            F.explode(cells).alias("cell"),
        )
    )

    def generate_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frac_bits = (batch["id"].to_numpy().view(np.uint64) + 1) * np.uint64(
                _GOLDEN_RATIO_64
            )
            points = np.minimum(
                (frac_bits * 2.0**-64 * n_slots).astype(np.int64), n_slots - 1
            )
            yield pa.record_batch({"place": batch["id"], "point": points})

    n_tasks = max(n_slots // _SLOTS_PER_TASK, spark.sparkContext.defaultParallelism)
    return (
        spark.range(0, n_slots, 1, n_tasks)
        .mapInArrow(generate_points, "place bigint, point bigint")
        .join(
            intervals,
            F.expr(
                f"point div {cell_width} = cell and before <= point and point < end"
            ),
        )
        .select("place", "source_key", "words", "blocks")
    )


def _assign_slots(
    sources: DataFrame, block_words: int, workspace: Workspace
) -> DataFrame:
    """Assign a ``slot`` and word capacity (``room``) to each ``block`` of a source's ``words``."""
    n_blocks = F.expr(f"(words + {block_words - 1}) div {block_words}")
    sources = sources.withColumn("blocks", n_blocks)
    n_sources, n_slots = sources.agg(
        F.count("*"), F.coalesce(F.sum("blocks"), F.lit(0))
    ).first()
    sampled = workspace.keep(_sample_slots(sources, n_sources, n_slots))
    range_bucket = F.expr(
        f"place div {n_slots // shuffle_partitions(sources.sparkSession) + 1}"
    )
    within_quota = (
        _with_exclusive_prefix_sum(
            sampled, ["source_key"], F.lit(1), range_bucket, "place"
        )
        .filter("before < blocks")
        .select("place", "source_key", "words", F.col("before").alias("block"))
    )
    missing = (
        sources.join(sampled.groupBy("source_key").count(), "source_key", "left")
        .fillna(0, "count")
        .filter("count < blocks")
        .select(
            "source_key",
            "words",
            F.expr("explode(sequence(count, blocks - 1)) as block"),
        )
        .withColumn("place", n_slots + F.pmod("source_key", F.lit(max(n_slots, 1))))
    )
    reconciled = workspace.keep(within_quota.unionByName(missing))
    capacity = F.least(
        F.col("words") - F.col("block") * block_words, F.lit(block_words)
    )
    return _with_exclusive_prefix_sum(
        reconciled, [], F.lit(1), range_bucket, "place", "source_key", "block"
    ).select(
        F.col("before").alias("slot"), "source_key", "block", capacity.alias("room")
    )


def _pack_blocks(
    doc_sizes: DataFrame, config: MixConfig, block_words: int
) -> DataFrame:
    """Pack each source's shuffled documents into blocks, returning one row per document segment."""
    bucket_bits = shuffle_partitions(doc_sizes.sparkSession).bit_length()
    doc_epochs = (
        doc_sizes.filter("size > 0")
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
        )
        .withColumn("draw", F.xxhash64(F.lit(config.seed), "epoch", *KEY))
    )
    epoch_offset = F.col("epoch").cast("bigint") * 2**bucket_bits
    range_bucket = epoch_offset + F.shiftright("draw", 64 - bucket_bits)
    blocks = F.expr(
        f"sequence(before div {block_words}, (before + size - 1) div {block_words})"
    )
    block_start = F.col("block") * block_words
    start = F.greatest("before", block_start)
    end = F.least(F.col("before") + F.col("size"), block_start + block_words)
    return (
        _with_exclusive_prefix_sum(
            doc_epochs,
            ["source_key"],
            F.col("size"),
            range_bucket,
            "draw",
            *KEY,
            "row_no",
        )
        .withColumn("block", F.explode(blocks))
        .withColumns(
            {
                "offset": start - block_start,
                "first_word": start - F.col("before"),
                "n_words": end - start,
            }
        )
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Build a mix plan. The result is deterministic and independent of input partitioning.

    A document's size is its word count, splitting on ASCII whitespace. Null and empty texts have
    size 0 and are never sampled. Null is treated as a regular source. Long documents span multiple
    slots. Duplicate rows count as separate documents, and ids may be null. Other columns are
    ignored, and empty input produces an empty mix.

    Each source contributes exactly its target, rounded to the nearest word. Only its last slot may
    be partially filled.
    """
    workspace = Workspace(docs.sparkSession)
    source = F.col(config.source).cast("string")
    doc_sizes = workspace.keep(
        docs.select(
            *key_columns(config.source),
            "doc_id",
            F.monotonically_increasing_id().alias("row_no"),
            source.alias("source"),
            F.xxhash64(source).alias("source_key"),
            F.regexp_count(text_or_empty(), F.lit(NON_SPACE_PATTERN))
            .cast("bigint")
            .alias("size"),
        )
    )
    source_sizes = doc_sizes.groupBy("source", "source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources = compute_source_targets(source_sizes, config, workspace)
    sources = sources.withColumn("words", F.round("target").cast("bigint"))
    total_words = sources.agg(F.sum("words")).first()[0] or 0
    block_words = max(min(config.block_words, total_words // config.min_slots), 1)
    slots = _assign_slots(sources, block_words, workspace)
    schedule_cols = [
        "slot",
        "offset",
        "source",
        "epoch",
        "doc_id",
        "first_word",
        "n_words",
    ]
    schedule = workspace.keep(
        _pack_blocks(doc_sizes, config, block_words)
        .join(slots, ["source_key", "block"])
        .withColumn("n_words", F.least("n_words", F.col("room") - F.col("offset")))
        .filter("n_words > 0")
        .select(*schedule_cols, *KEY, "row_no")
    )

    usage = schedule.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
    targets = sources.select("source_key", "source_size", "target")
    documents = lookup_join(doc_sizes, targets, "source_key", "row_no").join(
        usage, "row_no", "left"
    )
    stats_cols = ["doc_id", "size", "source_size", "target", "taken"]
    return MixPlan(
        schedule.drop("row_no"), documents.fillna(0, "taken").select(*stats_cols, *KEY)
    )


def _split_copy_counts(rows: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Join rows to their ``copies`` count, splitting large counts into batches to avoid skew."""
    is_hot_key = F.col("copies") > _BUNDLE_COPIES
    regular_rows = rows.join(copy_counts.filter(~is_hot_key), KEY)
    if copy_counts.filter(is_hot_key).isEmpty():
        return regular_rows
    batches = (
        rows.join(copy_counts.filter(is_hot_key), KEY)
        .withColumn(
            "copies", F.explode(F.sequence("copies", F.lit(1), F.lit(-_BUNDLE_COPIES)))
        )
        .repartition(shuffle_partitions(rows.sparkSession), *KEY, "copies")
    )
    return regular_rows.union(
        batches.withColumn("copies", F.least("copies", F.lit(_BUNDLE_COPIES)))
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampled rows with all columns, each repeated as scheduled by ``plan_mix``.

    Texts are never truncated: a document cut off by its source's last slot is included if at least
    half of it is scheduled. Rows with the same id, text and source are represented by a single row,
    whose replication is distributed across tasks when the copy count is large.
    """
    sampled = plan_mix(docs, config).documents.filter("2 * taken >= size and taken > 0")
    copy_counts = sampled.groupBy(*KEY).agg(
        F.expr("sum((2 * taken + size) div (2 * size)) as copies")
    )
    corpus = KeyedCorpus(docs, config.source)
    rows = _split_copy_counts(
        corpus.one_per_key(), Workspace(docs.sparkSession).keep(copy_counts)
    )
    return corpus.restore(
        rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )
