"""Remove passages that occur more than once, using relative Lempel-Ziv parsing.

Parsing every document against every reference block would be quadratic, so the data is partitioned
to put all possible matches of a window in the same block:

1. A window's *anchor* is its minimizer, the smallest hash of its word n-grams. Equal windows have
   equal anchors. Consecutive windows with the same anchor form a *passage*.
2. Anchors are counted. A passage whose anchor occurs once cannot match and is never shuffled.
3. The remaining passages are grouped by anchor into blocks of bounded size. Each block is
   indexed, and its passages are parsed against it. Long factors become spans.
4. Skewed anchors are salted across several blocks. Each block emits its distinct windows, anchored
   by their own hashes, and steps 2 to 4 repeat on those to find cross-block matches.

Hashes are used only for partitioning. Matching always compares the actual words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardveil.llm.arrays import (
    lengths_to_offsets,
    chunk_slices,
    merge_spans,
    segment_ids_at,
    segment_ids,
    ranges,
    take_with_columns,
    run_offsets,
    split_text_batches,
    to_binary_array,
    to_list_array,
    to_struct_array,
    window_hashes,
)
from wardveil.llm.corpus import KEY, KEY_SCHEMA, KeyedCorpus, Workspace
from wardveil.llm.relative_lz import ReferenceBlock
from wardveil.llm.words import Words
from wardveil.operators import union_all
from wardveil.operators.joins import lookup_join

Batches = Iterator[pa.RecordBatch]

_PASSAGE_LOCATION_SCHEMA = f"{KEY_SCHEMA}, start bigint, end bigint, anchor bigint"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_CLEANED_SCHEMA = f"text string, n_words bigint, n_removed bigint, spans {_SPANS_TYPE}"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _locate_passages(batches: Batches, window: int) -> Batches:
    """Yield each text's passage locations, with at most ``window`` windows per passage.

    If a passage keeps its anchor after one occurrence slides out of the window, it may match
    itself, so it is emitted twice.
    """
    anchor_words = -(-window // 3)
    for batch in split_text_batches(batches):
        words = Words(batch["text"])
        window_starts, offsets = words.windows(window)
        hashes = window_hashes(words.hashes(), anchor_words)
        anchors = _sliding_minimum(hashes, window - anchor_words + 1)[window_starts]
        text_ids = segment_ids(offsets)
        runs = run_offsets(anchors, text_ids)
        splits = run_offsets(anchors, text_ids, ranges(0, np.diff(runs)) // window)
        n_expired = lengths_to_offsets(hashes[window_starts] == anchors)
        passage_ids = segment_ids(
            lengths_to_offsets(1 + (n_expired[splits[1:] - 1] > n_expired[splits[:-1]]))
        )
        first_windows = splits[passage_ids]
        start = window_starts[first_windows] - words.bounds[text_ids[first_windows]]
        yield take_with_columns(
            batch.select(KEY),
            text_ids[first_windows],
            start=start,
            end=start + np.diff(splits)[passage_ids] + window - 1,
            anchor=anchors[first_windows].view(np.int64),
        )


def _extract_passages(batches: Batches) -> Batches:
    """Explode ``places`` into one row per passage, including the passage text."""
    for batch in split_text_batches(batches):
        words = Words(batch["text"])
        text_ids = segment_ids(
            lengths_to_offsets(batch["places"].value_lengths().to_numpy())
        )
        locations = batch["places"].flatten()
        fields = {
            field.name: values
            for field, values in zip(locations.type, locations.flatten())
        }
        start = fields["start"].to_numpy()
        end = fields["end"].to_numpy()
        text = words.joined(words.bounds[text_ids] + start, end - start)
        yield take_with_columns(batch.select(KEY), text_ids, **fields, text=text)


def _rebatch_by_anchor(batches: Batches) -> Batches:
    """Rebatch passages sorted by anchor so that only skewed anchors are split across blocks."""
    pending = []
    for batch in split_text_batches(batches):
        batch = pa.concat_batches([*pending, batch])
        anchors = batch["anchor"].to_numpy()
        split = (
            len(batch)
            if batch["shares"][-1].as_py() > 1
            else anchors.searchsorted(anchors[-1])
        )
        pending = [batch[split:]] if split < len(batch) else []
        if split:
            yield batch[:split]
    yield from pending


def _find_repeats_in_blocks(batches: Batches, window: int) -> Batches:
    """Yield repeated spans (with null text) and skewed anchors' windows for the next iteration."""
    for batch in _rebatch_by_anchor(batches):
        words = Words(batch["text"])
        block = ReferenceBlock(words, window)
        shifts = batch["start"].to_numpy() - block.bounds[:-1]

        starts, ends = block.repeated_spans()
        passage_ids = segment_ids_at(block.bounds, starts)
        yield take_with_columns(
            batch.select(KEY),
            passage_ids,
            start=starts + shifts[passage_ids],
            end=ends + shifts[passage_ids],
            anchor=pa.nulls(len(starts), pa.int64()),
            text=pa.nulls(len(starts), pa.string()),
        )

        is_skewed = batch["shares"].to_numpy() > 1
        if is_skewed.any():
            starts = ranges(
                block.bounds[:-1][is_skewed], words.counts[is_skewed] - window + 1
            )
            starts = starts[block.first_of_their_kind(starts)]
            passage_ids = segment_ids_at(block.bounds, starts)
            first_words = starts - passage_ids
            yield take_with_columns(
                batch.select(KEY),
                passage_ids,
                start=starts + shifts[passage_ids],
                end=starts + shifts[passage_ids] + window,
                anchor=window_hashes(words.hashes(), window)[first_words].view(
                    np.int64
                ),
                text=words.joined(first_words, np.full(len(first_words), window)),
            )


def _filter_candidate_passages(
    passages: DataFrame, crowd: int, workspace: Workspace
) -> DataFrame:
    """Keep passages whose anchor repeats, adding its number of salt buckets as ``shares``."""
    counts = passages.groupBy("anchor").count().filter("count > 1")
    salt_counts = workspace.keep(
        counts.select("anchor", F.ceil(F.col("count") / crowd).alias("shares"))
    )
    return lookup_join(passages, salt_counts, "anchor", [*KEY, "start"], "inner")


def _find_repeated_spans(
    texts: DataFrame, window: int, crowd: int, workspace: Workspace
) -> DataFrame:
    """Return the repeated word spans for each key. Spans may overlap."""
    locations = workspace.keep(
        texts.mapInArrow(
            partial(_locate_passages, window=window), _PASSAGE_LOCATION_SCHEMA
        )
    )
    candidates = workspace.keep(
        _filter_candidate_passages(locations, crowd, workspace)
        .groupBy(*KEY)
        .agg(
            F.collect_set(F.struct("start", "end", "anchor", "shares")).alias("places")
        )
    )
    passages = texts.join(candidates, KEY).mapInArrow(
        _extract_passages, f"{_PASSAGE_LOCATION_SCHEMA}, shares bigint, text string"
    )
    span_dfs = []
    while True:
        parsed = workspace.keep(
            passages.repartition("anchor", F.pmod(F.xxhash64(*KEY, "start"), "shares"))
            .sortWithinPartitions("anchor")
            .mapInArrow(
                partial(_find_repeats_in_blocks, window=window),
                f"{_PASSAGE_LOCATION_SCHEMA}, text string",
            )
        )
        span_dfs.append(parsed.filter("anchor is null"))
        pending_windows = parsed.filter("anchor is not null")
        if pending_windows.isEmpty():
            break
        passages = _filter_candidate_passages(pending_windows, crowd, workspace)
    spans = F.collect_set(F.struct("start", "end"))
    return union_all(span_dfs).groupBy(*KEY).agg(spans.alias("spans"))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge the spans and remove their words, including each word's trailing whitespace."""
    words = Words(texts)
    # Pad each text by one position so that spans from adjacent texts are not merged.
    offsets = words.bounds + np.arange(len(words.bounds))
    shifts = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = merge_spans(
        *(field.to_numpy() + shifts for field in spans.flatten().flatten())
    )
    text_ids = segment_ids_at(offsets, starts)
    span_offsets = np.searchsorted(starts, offsets)

    text_ends = words.text_bounds[1:] - 1
    start_bytes = words.starts[starts - text_ids]
    next_word_starts = np.append(words.starts, len(words.data))[ends - text_ids]
    removed_bytes = np.minimum(next_word_starts, text_ends[text_ids]) - start_bytes
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[ranges(start_bytes, removed_bytes)] = keep_mask[text_ends] = False
    output_offsets = (
        words.text_bounds
        - np.arange(len(offsets))
        - lengths_to_offsets(removed_bytes)[span_offsets]
    )
    merged = to_struct_array(
        start=starts - offsets[text_ids], end=ends - offsets[text_ids]
    )
    return to_struct_array(
        text=to_binary_array(words.data[keep_mask], output_offsets).view(pa.string()),
        n_words=words.counts,
        n_removed=np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        spans=to_list_array(merged, span_offsets),
    )


def _remove_spans_in_chunks(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_remove_spans(texts[chunk], spans[chunk]) for chunk in chunk_slices(texts)]
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, crowd: int = 512
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Repeats within a single text count, and all occurrences are removed. Words are split on ASCII
    whitespace and compared without normalization. ``crowd`` is the target number of passages per
    anchor in one block; it does not affect the result.

    Returns all rows and columns with ``text`` cleaned, plus ``n_words`` (before removal),
    ``n_removed`` and ``removed_spans`` (zero-based word indices, end exclusive), which overwrite
    existing columns of those names. Null text stays null and has no words; text shorter than a
    window is unchanged. Duplicate rows count as repeats. IDs may be null or duplicated.
    """
    if window < 1 or crowd < 2:
        raise ValueError("window must be at least 1 and crowd at least 2")
    spark = docs.sparkSession
    corpus = KeyedCorpus(docs)
    with Workspace(spark) as workspace:
        texts = corpus.rows.select(*KEY, "text")
        spans = Workspace(spark).keep(
            _find_repeated_spans(texts, window, crowd, workspace)
        )
    cleaned = F.arrow_udf(_remove_spans_in_chunks, _CLEANED_SCHEMA)("text", "spans")
    rows = corpus.rows.join(spans, KEY, "left").withColumn("cleaned", cleaned)
    return corpus.restore(
        rows,
        {
            "text": F.when(F.col("text").isNotNull(), F.col("cleaned.text")),
            "n_words": F.col("cleaned.n_words"),
            "n_removed": F.col("cleaned.n_removed"),
            "removed_spans": F.col("cleaned.spans"),
        },
    )
