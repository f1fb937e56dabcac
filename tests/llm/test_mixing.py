"""Tests for per-source word targets, the mixing schedule, and the mixed corpus."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_extra_columns_preserved,
    create_corpus_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_rows,
    words_of,
)
from tests.support import NO_BROADCAST, create_df, read_rows, settings
from wardveil.llm import mixing, queries
from wardveil.llm.corpus import Workspace
from wardveil.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    compute_source_targets,
)

WEIGHTS = {"a": 5, "b": 3, None: 2}
ROWS = [
    (n, generate_text(n, 5 + n % 40), "en", ["a", "a", "b", None, "unused"][n % 5])
    for n in range(500)
]


def collect_targets(spark, config: MixConfig, sizes: dict) -> dict:
    sizes_df = create_df(
        spark, "source string, source_size bigint", list(sizes.items())
    )
    with Workspace(spark) as workspace:
        return dict(
            compute_source_targets(sizes_df, config, workspace)
            .select("source", "target")
            .collect()
        )


def expected_targets(config: MixConfig, sizes: dict) -> dict:
    """Allocate word targets one source at a time, in ascending order of size-to-weight ratio."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle(config.weights)))
    targets = {}
    remaining_words = config.volume * sum(sizes.values())
    remaining_weight = sum(weights.values())
    for source in sorted(sources, key=lambda source: sizes[source] / weights[source]):
        targets[source] = min(
            remaining_words * weights[source] / remaining_weight,
            config.max_epochs * sizes[source],
        )
        remaining_words = remaining_words - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def test_targets_for_many_sources_with_skewed_sizes(spark):
    sizes = {f"host{n}": 10**9 // (n + 1) for n in range(5000)}
    config = queries.TRAINING_MIX
    assert collect_targets(spark, config, sizes) == pytest.approx(
        expected_targets(config, sizes), 1e-12
    )


def test_excess_is_redistributed_until_no_source_exceeds_max_epochs(spark):
    sizes = {None: 1000, "é": 500, "a": 10, "B": 90, "z": 0}
    targets = collect_targets(
        spark, MixConfig((3, 1, 2), volume=1.5, max_epochs=2), sizes
    )
    assert targets == {"B": 180, "a": 20, "z": 0, "é": 1000, None: 1200}
    assert collect_targets(spark, MixConfig({"a": 1, "é": 3}, 0.02), sizes)[
        "é"
    ] == pytest.approx(24)
    assert sum(collect_targets(spark, MixConfig(volume=5), sizes).values()) == 1600
    with pytest.raises(ValueError):
        MixConfig((1, -1))


def test_schedule_fills_slots_and_interleaves_sources_by_weight(spark):
    config = MixConfig(WEIGHTS, volume=1, max_epochs=3, block_words=16, min_slots=1)
    segments = (
        plan_mix(create_corpus_df(spark, ROWS), config)
        .schedule.orderBy("slot", "offset")
        .collect()
    )
    slot_sizes = Counter()
    slot_sources = {}
    words_read = Counter()
    for segment in segments:
        assert segment.offset == slot_sizes[segment.slot]
        assert segment.first_word == words_read[segment.doc_id, segment.epoch]
        assert (
            slot_sources.setdefault(segment.slot, segment.source)
            == ROWS[segment.doc_id][3]
        )
        slot_sizes[segment.slot] += segment.n_words
        words_read[segment.doc_id, segment.epoch] += segment.n_words
    assert list(slot_sizes) == list(range(len(slot_sizes)))
    for source, weight in WEIGHTS.items():
        n_full_slots, remainder = divmod(
            sum(len(words_of(row[1])) for row in ROWS) * weight // 10, 16
        )
        assert [
            slot_sizes[slot] for slot in slot_sizes if slot_sources[slot] == source
        ] == [16] * n_full_slots + [remainder]
    assert set(slot_sources.values()) == set(WEIGHTS)
    running_counts = Counter()
    for slot, source in slot_sources.items():
        running_counts[source] += 1
        assert all(
            abs(running_counts[src] - (slot + 1) * w / 10) < 3
            for src, w in WEIGHTS.items()
        )
    first_epoch_ids, second_epoch_ids = (
        [n for n, epoch in words_read if epoch == e and ROWS[n][3] == "b"]
        for e in (0, 1)
    )
    assert (
        len(first_epoch_ids) == 100
        and first_epoch_ids != sorted(first_epoch_ids)
        and first_epoch_ids[: len(second_epoch_ids)] != second_epoch_ids
    )


def test_heavily_skewed_sources_meet_targets_exactly(spark):
    rows = [(n, "word " * 10_000, "en", "huge") for n in range(20)]
    rows += [(n, generate_text(n, 250), "en", f"tiny{n}") for n in range(20, 60)]
    docs = create_corpus_df(spark, rows)
    config = MixConfig(volume=1.5, max_epochs=2, min_slots=1)
    sampled_words, targets = Counter(), {}
    for row in plan_mix(docs, config).documents.collect():
        sampled_words[rows[row.doc_id][3]] += row.taken
        targets[rows[row.doc_id][3]] = row.target
    assert (
        dict(sampled_words)
        == targets
        == {row[3]: 500 for row in rows} | {"huge": 295_000}
    )
    copies = Counter(
        row.doc_id for row in mix_documents(docs, config).select("doc_id").collect()
    )
    assert [copies[n] for n in range(20, 60)] == [2] * 40


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def collect_sampled_word_counts(docs, seed):
        return collect_sorted_rows(
            plan_mix(docs, MixConfig(WEIGHTS, 0.5, seed=seed)).documents,
            "doc_id",
            "taken",
        )

    docs = create_corpus_df(spark, ROWS)
    with settings(spark, NO_BROADCAST | {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_counts = collect_sampled_word_counts(docs.repartition(5), 0)
    assert (
        collect_sampled_word_counts(docs, 0)
        == repartitioned_counts
        != collect_sampled_word_counts(docs, 1)
    )


def test_edge_case_rows(spark):
    rows = edge_case_rows()
    config = MixConfig(volume=2, max_epochs=2)
    documents = plan_mix(create_corpus_df(spark, rows), config).documents
    sizes = sort_rows((row[0], len(words_of(row[1]))) for row in rows)
    assert collect_sorted_rows(documents, "doc_id", "size") == sizes
    assert all(0 <= 2 * row.size - row.taken <= 12 for row in documents.collect())
    mixed = mix_documents(create_corpus_df(spark, rows), config)
    copies = Counter(
        row.doc_id for row in mixed.filter("doc_id is distinct from -7").collect()
    )
    assert copies == {None: 4, 1004: 2, 1005: 4, 1006: 4}
    assert_extra_columns_preserved(mixed)


def test_copies_of_heavily_duplicated_row_are_spread_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_BUNDLE_COPIES", 16)
    rows = [(1, "again and again", "en", "a")] * 1001 + [(2, "only once", "en", "a")]
    mixed = mix_documents(
        create_corpus_df(spark, rows), MixConfig(volume=2, max_epochs=2)
    )
    output_rows = mixed.select("doc_id", F.spark_partition_id().alias("task")).collect()
    assert Counter(row.doc_id for row in output_rows) == {1: 2002, 2: 2}
    assert max(Counter(row.task for row in output_rows).values()) < 600
    assert_extra_columns_preserved(mixed.filter("doc_id = 1"))


@pytest.mark.parametrize("rows", [[], [(1, None, "en", "a")]])
def test_empty_input_or_null_text(spark, rows):
    documents = plan_mix(create_corpus_df(spark, rows), MixConfig()).documents
    assert collect_sorted_rows(documents, "size", "target", "taken") == [
        (0, 0.0, 0)
    ] * len(rows)


def test_query_meets_source_targets_within_tolerance(spark, medium):
    docs = {doc["doc_id"]: doc for doc in read_rows(medium, "documents")}
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, medium).collect():
        assert (
            row.size == len(words_of(docs[row.doc_id]["text"]))
            and row.taken <= 2 * row.size
        )
        rows_by_source[docs[row.doc_id]["source"]].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = collect_targets(spark, queries.TRAINING_MIX, sizes)
    assert targets == pytest.approx(
        expected_targets(queries.TRAINING_MIX, sizes), 1e-12
    )
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, rows in rows_by_source.items():
        assert {(row.source_size, row.target) for row in rows} == {
            (sizes[source], targets[source])
        }
        assert sum(row.taken for row in rows) == pytest.approx(
            targets[source], rel=0.01
        )
