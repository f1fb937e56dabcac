"""Detect credentials in text using known patterns and randomness tests.

A single pass matches the known patterns and tests every long run of key-like characters. A corpus
contains billions of such runs, so a fixed significance level would give millions of false
positives. Instead, the Benjamini-Hochberg procedure sets the threshold over all distinct runs,
stratified by encoding and length class. Strata with many long words and low test power flag little
or nothing. P-values are quantized to a fixed grid, so the procedure needs only a small histogram.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardveil.functions.lists import array_literal
from wardveil.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    split_text_batches,
    to_list_array,
    to_struct_array,
)
from wardveil.llm.corpus import Workspace, text_or_empty, get_column_type
from wardveil.llm.randomness import RandomnessScorer
from wardveil.llm.words import Words


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule that reports leftmost matches whose ``group`` is at least ``min_length`` long.

    The reported span is that capture group, or the entire match if ``whole_match`` is set.
    The pattern must behave the same in Python's ``re`` and in RE2, which prefilters the texts.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    whole_match: bool = False

    def find(self, texts: pa.Array) -> Iterator[tuple[int, re.Match]]:
        """Yield ``(text index, match)`` pairs."""
        pattern = re.compile(self.pattern, re.ASCII)
        for index in pc.indices_nonzero(
            pc.match_substring_regex(texts, self.pattern)
        ).to_pylist():
            for match in pattern.finditer(texts[index].as_py()):
                if len(match[self.group]) >= self.min_length:
                    yield index, match


_SECRET_NAME = "password|passwd|secret|token|api_?key"

SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        rf"""(?i)({_SECRET_NAME})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", 20),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_SCAN_SCHEMA = (
    "known array<struct<kind: string, start: bigint, end: bigint>>,"
    " runs array<struct<start: bigint, end: bigint, hash: bigint,"
    " encoding: string, length_class: bigint, p_value: double>>"
)


def _find_pattern_spans(texts: pa.Array, shapes: Sequence[SecretPattern]) -> pa.Array:
    spans = [[] for _ in range(len(texts))]
    for pattern in shapes:
        for index, match in pattern.find(texts):
            spans[index].append(
                (pattern.kind, *match.span(0 if pattern.whole_match else pattern.group))
            )
    return pa.array(spans, pa.list_(_SPAN_TYPE))


def _score_candidate_runs(
    texts: pa.Array, min_length: int, scorer: RandomnessScorer
) -> pa.Array:
    matches = list(
        SecretPattern("run", f"[A-Za-z0-9+/_-]{{{min_length},}}").find(texts)
    )
    locations = np.array(
        [(index, *match.span()) for index, match in matches], np.int64
    ).reshape(-1, 3)
    strings = pa.array([match[0] for _, match in matches], pa.string())
    runs = to_struct_array(
        start=locations[:, 1],
        end=locations[:, 2],
        hash=Words(strings).hashes().view(np.int64),
        **scorer.assess(*from_binary_array(strings, np.uint8)),
    )
    return to_list_array(
        runs, lengths_to_offsets(np.bincount(locations[:, 0], minlength=len(texts)))
    )


def _scan(
    batches: Iterator[pa.RecordBatch], shapes: Sequence[SecretPattern], min_length: int
) -> Iterator[pa.RecordBatch]:
    scorer = RandomnessScorer()
    for batch in split_text_batches(batches):
        pattern_spans = _find_pattern_spans(batch["text"], shapes)
        runs = _score_candidate_runs(batch["text"], min_length, scorer)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "known": pattern_spans, "runs": runs}
        )


def compute_fdr_thresholds(runs: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Return the largest significant p-value, if any, per ``encoding`` and ``length_class``."""
    group_keys = ["encoding", "length_class"]
    histogram = runs.groupBy(*group_keys, "p_value").agg(
        F.count_distinct("hash").alias("n")
    )
    rank = F.sum("n").over(Window.partitionBy(*group_keys).orderBy("p_value"))
    n_tests = F.sum("n").over(Window.partitionBy(*group_keys))
    return (
        histogram.withColumn("allowed", false_discovery_rate * rank / n_tests)
        .filter("p_value <= allowed")
        .groupBy(*group_keys)
        .agg(F.max("p_value").alias("level"))
    )


def find_secrets(
    docs: DataFrame,
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    min_length: int = 20,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Return each document's ``doc_id`` and secret ``spans`` (``kind``, ``start``, ``end``).

    Positions are zero-based code point offsets, end exclusive. Matches of different patterns in
    ``shapes`` may overlap, and all are kept. Random runs of at least ``min_length`` characters are
    added with kind ``random`` unless a pattern matched the same span. Spans are sorted by start,
    then by pattern order.

    Null or empty text has no spans. A string repeated across rows counts as one test and is
    reported in all of them or none. IDs may be null or duplicated, other columns are ignored, and
    empty input gives empty output.
    """
    if min_length < 4:
        raise ValueError("runs of fewer than 4 characters cannot be tested")
    scanned = Workspace(docs.sparkSession).keep(
        docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
            partial(_scan, shapes=shapes, min_length=min_length),
            f"doc_id {get_column_type(docs, 'doc_id')}, {_SCAN_SCHEMA}",
        )
    )
    thresholds = compute_fdr_thresholds(
        scanned.select(F.inline("runs")), false_discovery_rate
    ).collect()
    thresholds = array_literal(
        [row.asDict() for row in thresholds],
        "struct<encoding: string, length_class: bigint, level: double>",
    )

    def is_significant(run: Column) -> Column:
        def meets_threshold(stratum: Column) -> Column:
            in_stratum = (run.encoding == stratum.encoding) & (
                run.length_class == stratum.length_class
            )
            return in_stratum & (run.p_value <= stratum.level)

        return F.exists(thresholds, meets_threshold)

    def get_offsets(span: Column) -> Column:
        return F.struct(span.start.alias("start"), span.end.alias("end"))

    def label_span(kind: Column, span: Column) -> Column:
        return F.struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    kinds = array_literal([pattern.kind for pattern in shapes] + ["random"], "string")
    random_spans = F.transform(F.filter("runs", is_significant), get_offsets)
    new_spans = F.array_except(random_spans, F.transform("known", get_offsets))
    spans = F.concat(
        "known", F.transform(new_spans, lambda span: label_span(F.lit("random"), span))
    )
    sortable_spans = F.transform(
        spans,
        lambda span: F.struct(
            span.start, F.array_position(kinds, span.kind), span.alias("span")
        ),
    )
    return scanned.select("doc_id", F.sort_array(sortable_spans)["span"].alias("spans"))
