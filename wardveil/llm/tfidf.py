"""TF-IDF weights of word shingles, computed from exact corpus-wide document frequencies.

A corpus has about as many distinct shingles as words, so the frequencies are too large to broadcast
and expensive to join row by row. Instead, texts are grouped into *packs* of a few megabytes. Each
pack pre-aggregates its shingle counts, which are shuffled as arrays and summed by hash range. Only
shingles that occur in more than one text are sent back. Each shingle costs at most one entry per
pack, regardless of its frequency.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardveil.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    segment_ids,
    run_offsets,
    split_text_batches,
    to_binary_array,
)
from wardveil.llm.corpus import (
    Workspace,
    fingerprint,
    shuffle_partitions,
    text_or_empty,
)
from wardveil.llm.words import Words

_PACK_BYTES = 4 << 20

# Bytes of input text per hash range, equivalent to about a million shingles.
_RANGE_BYTES = 6 << 20

_COUNTS_SCHEMA = "pack bigint, shingles binary, counts binary"


@dataclass(frozen=True)
class TfidfWeighting:
    """Shingle size and weighting settings. A shingle's weight is its term frequency times ``idf``.

    Words are split on ASCII whitespace and ASCII-lowercased. Near duplicates inflate the frequency
    of their shared shingles, so under plain IDF a few edits would outweigh the shared content. Two
    settings counteract this; set both to 0 for plain IDF. ``smoothing`` times the number of texts
    is added to every document frequency, so a few duplicates barely reduce a shingle's weight.
    ``floor`` is the minimum IDF, as a fraction of the rarest shingle's IDF.
    """

    shingle_words: int = 5
    smoothing: float = 0.001
    floor: float = 0.5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.smoothing < 0 or not 0 <= self.floor <= 1:
            raise ValueError(
                "a shingle needs a word, smoothing is 0 or more, and floor in [0, 1]"
            )

    def idf(self, frequencies: np.ndarray, n_texts: int) -> np.ndarray:
        """Return the inverse document frequency, normalized to 1 for a shingle in only one text."""
        pseudocount = self.smoothing * n_texts
        smoothed_total = n_texts + 1 + pseudocount
        scaled_idf = np.log(smoothed_total / (frequencies + pseudocount)) / log(
            smoothed_total / (1 + pseudocount)
        )
        return self.floor + (1 - self.floor) * scaled_idf


@dataclass(frozen=True)
class TfidfVectors:
    """Sparse vectors of each text's shingle weights. ``shared`` marks shingles in other texts."""

    bounds: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray
    shared: np.ndarray


def _assign_pack_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_pack_id = TaskContext.get().partitionId() << 32
    for pack_id, batch in enumerate(
        split_text_batches(batches, _PACK_BYTES), first_pack_id
    ):
        yield batch.append_column("pack", pa.array(np.full(len(batch), pack_id)))


def deduplicate_texts(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each distinct ``text`` with its ``digest``, ``node`` ID, ``bytes`` and ``pack`` ID."""
    texts = docs.select(text_or_empty().alias("text")).distinct()
    return workspace.keep(
        texts.mapInArrow(_assign_pack_ids, "text string, pack bigint").withColumns(
            {
                "node": F.monotonically_increasing_id(),
                "digest": fingerprint(F.col("text")),
                "bytes": F.octet_length("text"),
            }
        )
    )


def _count_terms(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (shingle, text index) pairs and their counts, sorted by shingle."""
    shingles, offsets = Words(texts, fold=True).shingles(width)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_ids = segment_ids(offsets)[order]
    runs = run_offsets(shingles, text_ids)
    return shingles[runs[:-1]], text_ids[runs[:-1]], np.diff(runs)


def _count_pack_frequencies(
    batches: Iterator[pa.RecordBatch], width: int, n_ranges: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pack_ids = batch["pack"].to_numpy()
        pack_offsets = run_offsets(pack_ids)
        for start, end in zip(pack_offsets, pack_offsets[1:]):
            shingles, _, _ = _count_terms(batch["text"][start:end], width)
            runs = run_offsets(shingles)
            shingles = shingles[runs[:-1]]
            hash_ranges = ((shingles >> 32) * np.uint64(n_ranges) >> 32).view(np.int64)
            range_offsets = run_offsets(hash_ranges)
            yield pa.record_batch(
                {
                    "pack": np.full(len(range_offsets) - 1, pack_ids[start]),
                    "shingles": to_binary_array(shingles, range_offsets),
                    "counts": to_binary_array(
                        np.diff(runs).astype(np.uint32), range_offsets
                    ),
                    "hash_range": hash_ranges[range_offsets[:-1]],
                }
            )


def _aggregate_document_frequencies(requests: pa.Table) -> pa.Table:
    """Return corpus-wide document frequencies for each pack's shingles found in multiple texts."""
    shingles, offsets = from_binary_array(requests["shingles"], np.uint64)
    _, shingle_ids = np.unique(shingles, return_inverse=True)
    totals = np.bincount(
        shingle_ids, from_binary_array(requests["counts"], np.uint32)[0]
    )[shingle_ids]
    shared_indices = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    columns = {
        "pack": requests["pack"],
        "shingles": to_binary_array(shingles[shared_indices], offsets),
        "counts": to_binary_array(totals[shared_indices], offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _build_tfidf_vectors(
    texts: pa.Array, global_counts: pa.Table, weighting: TfidfWeighting, n_texts: int
) -> TfidfVectors:
    shingles, text_ids, term_counts = _count_terms(texts, weighting.shingle_words)
    runs = run_offsets(shingles)
    frequencies = np.ones(len(runs) - 1)
    if len(global_counts):
        shared_indices = shingles[runs[:-1]].searchsorted(
            from_binary_array(global_counts["shingles"], np.uint64)[0]
        )
        frequencies[shared_indices] = from_binary_array(
            global_counts["counts"], np.float64
        )[0]
    frequencies = np.repeat(frequencies, np.diff(runs))
    weights = (term_counts * weighting.idf(frequencies, n_texts)).astype(np.float32)
    order = np.argsort(text_ids.astype(np.min_scalar_type(len(texts))), kind="stable")
    offsets = lengths_to_offsets(np.bincount(text_ids, minlength=len(texts)))
    return TfidfVectors(
        offsets, shingles[order], weights[order], frequencies[order] > 1
    )


def map_vectors(
    texts: DataFrame,
    function: Callable[[np.ndarray, TfidfVectors], pa.Table],
    schema: str,
    weighting: TfidfWeighting,
    workspace: Workspace,
) -> DataFrame:
    """Apply ``function`` to the node IDs and vectors of each pack from ``deduplicate_texts``."""
    n_texts, n_bytes = texts.agg(F.count("*"), F.sum("bytes")).first()
    n_ranges = max(
        shuffle_partitions(texts.sparkSession), (n_bytes or 0) // _RANGE_BYTES
    )
    count_shingles = partial(
        _count_pack_frequencies, width=weighting.shingle_words, n_ranges=n_ranges
    )
    requests = texts.select("pack", "text").mapInArrow(
        count_shingles, f"{_COUNTS_SCHEMA}, hash_range bigint"
    )
    global_counts = workspace.keep(
        requests.groupBy("hash_range").applyInArrow(
            _aggregate_document_frequencies, _COUNTS_SCHEMA
        )
    )

    def process_pack(rows: pa.Table, counts: pa.Table) -> pa.Table:
        vectors = _build_tfidf_vectors(
            rows["text"].combine_chunks(), counts, weighting, n_texts
        )
        return function(rows["node"].to_numpy(), vectors)

    packs = texts.select("pack", "node", "text").groupBy("pack")
    return packs.cogroup(global_counts.groupBy("pack")).applyInArrow(
        process_pack, schema
    )
