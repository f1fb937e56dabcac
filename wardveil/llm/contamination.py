"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is represented as a set of (shingle, offset) pairs. A document span
that contains ``needed`` of a window's ``n`` shingles must contain at least one of any
``n - needed + 1`` of them (Chaudhuri, Ganti and Kaushik, ICDE 2006). The steps are:

1. Count the benchmark's shingles across all documents, and sort each window's by frequency.
2. Join only that prefix of rarest shingles with the documents' shingles.
3. Apply length and position filters: the window must fit in the document around the shared shingle.
4. Verify containment on the window-sized span, using the context words stored with the shingle.

Fixed-size Bloom filters drop irrelevant shingles before the shuffles. Neither the texts nor the
benchmark are shuffled in full or broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardveil.llm.arrays import (
    lengths_to_offsets,
    segment_ids_at,
    segment_ids,
    ranges,
    take_with_columns,
    split_text_batches,
    to_list_array,
    to_struct_array,
    window_hashes,
)
from wardveil.llm.bloom import BloomFilter, build_bloom_filter
from wardveil.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    Workspace,
    key_columns,
    let,
    get_column_type,
    drop_by_keys,
)
from wardveil.llm.words import LETTERS_AND_DIGITS, Words
from wardveil.operators.joins import lookup_join

Batches = Iterator[pa.RecordBatch]

# Sliding windows duplicate each word of an item many times, so process items in small chunks.
_ITEM_CHUNK_BYTES = 128 << 10

_PROBES = "array<struct<shingle: bigint, position: bigint, context_start: bigint, context: string>>"


@dataclass(frozen=True)
class ContaminationConfig:
    """Matching rules and thresholds for detecting benchmark text in a document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window_words`` consecutive words of an item, or all words of a shorter item. It matches a
    document span of equal length that contains at least ``containment_percent`` of its shingles at
    the same offsets; 100 requires an exact match. A document is contaminated if it has a match and
    matches cover at least ``hit_percent`` of its words.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment_percent: int = 100
    hit_percent: int = 5

    def __post_init__(self) -> None:
        is_valid_width = 1 <= self.shingle_words <= self.window_words
        if not (is_valid_width and 0 < self.containment_percent <= 100):
            raise ValueError(
                "a shingle must fit in a window, and containment lie in (0, 100]"
            )

    def needed(self, n_shingles: Column) -> Column:
        """Return the minimum number of a window's shingles required for a match."""
        return F.ceil(n_shingles * self.containment_percent / 100).cast("int")


def _split_words(texts: pa.Array) -> Words:
    return Words(texts, LETTERS_AND_DIGITS, fold=True)


def _item_windows(batches: Batches, width: int) -> Batches:
    for batch in split_text_batches(batches, _ITEM_CHUNK_BYTES):
        words = _split_words(batch["text"])
        sizes = np.minimum(words.counts, width)
        window_counts = np.where(sizes > 0, words.counts - sizes + 1, 0)
        item_indices = segment_ids(lengths_to_offsets(window_counts))
        windows = words.joined(
            ranges(words.bounds[:-1], window_counts), sizes[item_indices]
        )
        yield take_with_columns(batch.select(["item_id"]), item_indices, window=windows)


def _window_shingles(batches: Batches, width: int) -> Batches:
    for batch in batches:
        words = _split_words(batch["window"])
        shingles, bounds = words.shingles(width)
        window_indices = segment_ids(bounds)
        yield take_with_columns(
            batch,
            window_indices,
            size=words.counts[window_indices],
            width=np.minimum(words.counts, width)[window_indices],
            offset=ranges(0, np.diff(bounds)),
            shingle=shingles.view(np.int64),
        )


def _filter_shingles(
    words: Words, widths: list[int], bloom: BloomFilter
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each width with the start positions and hashes of shingles that pass the filter."""
    hashes = words.hashes()
    for width in widths:
        shingles = window_hashes(hashes, width)
        starts = bloom.passes(shingles)
        starts = starts[
            starts + width <= words.bounds[segment_ids_at(words.bounds, starts) + 1]
        ]
        yield width, starts, shingles[starts].view(np.int64)


def _count_shingles(batches: Batches, widths: list[int], bloom: BloomFilter) -> Batches:
    for batch in split_text_batches(batches):
        for _, _, shingles in _filter_shingles(
            _split_words(batch["text"]), widths, bloom
        ):
            unique_shingles, counts = np.unique(shingles, return_counts=True)
            yield pa.record_batch({"shingle": unique_shingles, "times": counts})


def _probe(
    batches: Batches,
    widths: list[int],
    bloom: BloomFilter,
    overlap: ContaminationConfig,
) -> Batches:
    """Yield each document's word count and candidate shingles, with context for verification."""
    for batch in split_text_batches(batches):
        words = _split_words(batch["text"])
        probe_docs = []
        probes = []
        for width, positions, shingles in _filter_shingles(words, widths, bloom):
            context_size = (
                overlap.window_words - width if width == overlap.shingle_words else 0
            )
            doc_indices = segment_ids_at(words.bounds, positions)
            starts = np.maximum(positions - context_size, words.bounds[doc_indices])
            ends = np.minimum(
                positions + width + context_size, words.bounds[doc_indices + 1]
            )
            probe_docs.append(doc_indices)
            probes.append(
                to_struct_array(
                    shingle=shingles,
                    position=positions - words.bounds[doc_indices],
                    context_start=starts - words.bounds[doc_indices],
                    context=words.joined(starts, ends - starts),
                )
            )
        probe_docs = np.concatenate(probe_docs)
        probes = pa.concat_arrays(probes).take(np.argsort(probe_docs, kind="stable"))
        yield take_with_columns(
            batch.drop_columns("text"),
            np.arange(len(batch)),
            n_words=words.counts,
            probes=to_list_array(
                probes,
                lengths_to_offsets(np.bincount(probe_docs, minlength=len(batch))),
            ),
        )


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, overlap: ContaminationConfig
) -> DataFrame:
    """Select enough of each window's rarest shingles that any match must contain at least one."""
    entry = F.struct(F.coalesce("times", F.lit(0)).alias("times"), "shingle", "offset")
    ordered = (
        lookup_join(shingles, frequencies, "shingle", ["window", "offset"])
        .groupBy("window", "size", "width")
        .agg(F.sort_array(F.collect_list(entry)).alias("ordered"))
    )
    prefix_length = F.size("ordered") - overlap.needed(F.size("ordered")) + 1
    return ordered.select(
        "window", "size", "width", F.inline(F.slice("ordered", 1, prefix_length))
    )


def _find_occurrences(
    doc_probes: DataFrame, prefixes: DataFrame, overlap: ContaminationConfig
) -> DataFrame:
    """Return the document key, ``window``, ``start`` and ``end`` of each verified match."""
    size = F.col("size").cast("int")
    width = F.col("width").cast("int")
    start = F.col("position") - F.col("offset")
    length_filter = size <= F.col("n_words")
    position_filter = (start >= 0) & (start + size <= F.col("n_words"))

    def count_matching_shingles(pair: Column) -> Column:
        def matches_at(pos: Column) -> Column:
            return F.slice(pair[0], pos, width) == F.slice(pair[1], pos, width)

        return F.size(F.filter(F.sequence(F.lit(1), size - width + 1), matches_at))

    context_offset = F.greatest(start - F.col("context_start"), F.lit(0)).cast("int")
    span_words = F.slice(F.split("context", " "), context_offset + 1, size)
    n_matching = let(
        F.array(span_words, F.split("window", " ")), count_matching_shingles
    )
    return (
        doc_probes.select(*KEY, "n_words", F.inline("probes"))
        .join(prefixes, "shingle")
        .filter(
            length_filter
            & position_filter
            & (n_matching >= overlap.needed(size - width + 1))
        )
        .select(*KEY, "window", start.alias("start"), (start + size).alias("end"))
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions in the union of the spans, which must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc[1], span["end"])
        return F.array(acc[0] + max_end - F.greatest(acc[1], span["start"]), max_end)

    return F.aggregate(spans, F.expr("array(0, 0)").cast("array<bigint>"), merge_span)[
        0
    ]


def _build_prefix_index(
    docs: DataFrame,
    windows: DataFrame,
    overlap: ContaminationConfig,
    workspace: Workspace,
) -> tuple[DataFrame, list[int]]:
    """Return each window's prefix of rarest shingles in ``docs``, and all shingle widths."""
    shingles = workspace.keep(
        windows.select("window")
        .distinct()
        .mapInArrow(
            partial(_window_shingles, width=overlap.shingle_words),
            "window string, size bigint, width bigint, offset bigint, shingle bigint",
        )
    )
    widths = sorted(
        {overlap.shingle_words, *shingles.agg(F.collect_set("width")).first()[0]}
    )
    count_fn = partial(
        _count_shingles, widths=widths, bloom=build_bloom_filter(shingles, "shingle")
    )
    counts = docs.select("text").mapInArrow(count_fn, "shingle bigint, times bigint")
    frequencies = workspace.keep(
        counts.groupBy("shingle").agg(F.sum("times").alias("times"))
    )
    return (
        workspace.keep(_select_prefix_shingles(shingles, frequencies, overlap)),
        widths,
    )


def _build_report(
    docs: DataFrame, benchmark: DataFrame, overlap: ContaminationConfig
) -> DataFrame:
    with Workspace(docs.sparkSession) as workspace:
        windows = benchmark.select("item_id", "text").mapInArrow(
            partial(_item_windows, width=overlap.window_words),
            f"item_id {get_column_type(benchmark, 'item_id')}, window string",
        )
        windows = workspace.keep(windows.distinct())
        prefixes, widths = _build_prefix_index(docs, windows, overlap, workspace)
        bloom = build_bloom_filter(prefixes, "shingle")
        doc_probes = workspace.keep(
            docs.select(*key_columns(), "doc_id", "text").mapInArrow(
                partial(_probe, widths=widths, bloom=bloom, overlap=overlap),
                f"{KEY_SCHEMA}, doc_id {get_column_type(docs, 'doc_id')}, n_words bigint, probes {_PROBES}",
            )
        )
        hits = (
            _find_occurrences(doc_probes, prefixes, overlap)
            .join(windows, "window")
            .groupBy(*KEY)
            .agg(
                F.sort_array(F.collect_set(F.struct("start", "end"))).alias(
                    "hit_spans"
                ),
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            )
        )
        n_hit = F.col("n_hit")
        is_contaminated = (n_hit > 0) & (
            100 * n_hit >= overlap.hit_percent * F.col("n_words")
        )
        return Workspace(docs.sparkSession).keep(
            doc_probes.drop("probes")
            .join(hits, KEY, "left")
            .withColumns(
                {
                    name: F.coalesce(name, F.array())
                    for name in ("hit_spans", "item_ids")
                }
            )
            .withColumn("n_hit", _count_covered_positions(F.col("hit_spans")))
            .withColumn("contaminated", is_contaminated)
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Check each document against a benchmark with the columns ``item_id`` and ``text``.

    Returns one row per document with ``doc_id``, ``n_words``, ``hit_spans`` (zero-based word
    offsets of each match, end exclusive), the distinct matched ``item_ids``, ``n_hit`` (words
    covered) and ``contaminated``.

    Null and empty texts have no words, so they never match and are clean. Items with a null ID
    produce hits but are omitted from ``item_ids``. Duplicate documents are all returned, and
    document IDs may be null. Other columns are ignored. With an empty benchmark, all documents are
    clean.
    """
    return _build_report(docs, benchmark, overlap).drop(*KEY)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all columns."""
    return drop_by_keys(
        docs, _build_report(docs, benchmark, overlap).filter("contaminated")
    )
