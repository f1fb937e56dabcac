"""Test benchmark contamination detection against a brute-force sliding-window search."""

import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_matches_reference_sql,
    create_corpus_df,
    sort_rows,
    make_doc_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_rows,
)
from tests.support import NO_BROADCAST, create_df, settings
from wardveil.llm import queries
from wardveil.llm.arrays import splitmix64
from wardveil.llm.bloom import build_bloom_filter
from wardveil.llm.contamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def split_words(text: str | None) -> tuple[str, ...]:
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force(rows: list[tuple], items: list[tuple], width: int = 13) -> list[tuple]:
    item_ids_by_window = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - width + 1, bool(words))):
            item_ids_by_window.setdefault(words[start : start + width], set()).add(
                item_id
            )
    result = []
    for doc_id, text, *_ in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_window)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_window:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_window[words[start : start + size]]
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids - {None}),
                contaminated,
            )
        )
    return sort_rows(result)


def test_long_and_short_items_and_edge_case_rows(spark):
    question = generate_text("question", 40).split()
    window_text = " ".join(question[5:18])
    items = [
        (1, " ".join(question)),
        (10, window_text),
        (10, window_text),
        (2, "Été 42"),
        (3, "zzz"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (None, "an item without any id"),
        (6, generate_text("long", 3000)),
    ]
    texts = [
        f"{generate_text(1, 30)} {'-'.join(question).upper()}",
        " ".join(question[:12]),
        f"{window_text} {generate_text(2, 247)}",
        f"{generate_text(3, 248)} {window_text}",
        " ".join(reversed(question)),
        "ÉTé, 42 été 42 zzz",
        "an item without",
        "any id, an item without any id",
    ]
    rows = make_doc_rows(texts) + edge_case_rows()
    docs = create_corpus_df(spark, rows)
    benchmark = create_df(spark, BENCHMARK_SCHEMA, items)
    actual = collect_sorted_rows(find_contamination(docs, benchmark), *COLUMNS)
    assert actual == brute_force(rows, items)
    assert (2, 260, 13, [1, 10], True) in actual and (
        3,
        261,
        13,
        [1, 10],
        False,
    ) in actual
    clean_docs = drop_contaminated(docs, benchmark)
    assert collect_sorted_rows(clean_docs, "doc_id") == sort_rows(
        row[:1] for row in actual if not row[-1]
    )
    assert_extra_columns_preserved(clean_docs)


def test_matches_brute_force_when_all_shingles_are_frequent(spark):
    rng = random.Random(3)
    items = [(n, " ".join(rng.choices("abc", k=rng.randint(4, 9)))) for n in range(25)]
    rows = make_doc_rows(
        " ".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(80)
    )
    with settings(spark, NO_BROADCAST):
        result = find_contamination(
            create_corpus_df(spark, rows),
            create_df(spark, BENCHMARK_SCHEMA, items),
            ContaminationConfig(6),
        )
    assert collect_sorted_rows(result, *COLUMNS) == brute_force(rows, items, 6)


def test_lower_containment_threshold_tolerates_one_substitution_at_any_position(spark):
    words = generate_text("item", 13).split()
    texts = [" ".join(words[:i] + ["other"] + words[i + 1 :]) for i in range(13)]
    texts.append(
        " ".join(word if i not in (3, 8) else "other" for i, word in enumerate(words))
    )
    benchmark = create_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(words))])
    result = find_contamination(
        create_corpus_df(spark, make_doc_rows(texts)),
        benchmark,
        ContaminationConfig(13, 3, 70),
    )
    assert dict(collect_sorted_rows(result, "doc_id", "n_hit")) == {
        **dict.fromkeys(range(13), 13),
        13: 0,
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = splitmix64(np.arange(1, 100_001, dtype=np.uint64))
    inserted_hashes = create_df(
        spark, "value bigint", zip(hashes[:1000].view(np.int64).tolist())
    )
    matched_indices = build_bloom_filter(inserted_hashes, "value").passes(hashes)
    assert (
        matched_indices[:1000].tolist() == list(range(1000))
        and len(matched_indices) < 1050
    )


def test_empty_inputs_and_invalid_config(spark):
    benchmark = create_df(spark, BENCHMARK_SCHEMA, [(1, "some words")])
    assert find_contamination(create_corpus_df(spark, []), benchmark).collect() == []
    result = find_contamination(
        create_corpus_df(spark, make_doc_rows(["some words"])), benchmark.limit(0)
    )
    assert collect_sorted_rows(result, *COLUMNS) == [(0, 2, 0, [], False)]
    with pytest.raises(ValueError):
        ContaminationConfig(window_words=2)


def test_query_matches_reference_sql(spark, medium):
    assert_matches_reference_sql(
        queries.benchmark_overlap(spark, medium), "benchmark_overlap", medium
    )
