"""Test quality metrics against a Python reference and predictions against ground-truth labels."""

import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    assert_extra_columns_preserved,
    create_corpus_df,
    sort_rows,
    make_doc_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_rows,
    words_of,
)
from tests.support import get_executed_plan, read_rows
from wardveil.llm import queries
from wardveil.llm.corpus import text_or_empty
from wardveil.llm.label_model import fit_label_model
from wardveil.llm.quality import drop_low_quality, score_quality, measure

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(5)
    fragments = [
        "a",
        "a",
        "b",
        "é",
        "😀",
        "#",
        "<",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(200)]
    rows = (
        make_doc_rows([*texts, "a a a", "a a a a", "ab c d a bc d", "x y " * 40_000])
        + edge_case_rows()
    )
    actual = collect_sorted_rows(
        score_quality(create_corpus_df(spark, rows)), "doc_id", *METRIC_COLUMNS
    )
    assert actual == sort_rows((row[0], *expected_metrics(row[1])) for row in rows)


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(6)
    accuracies = (0.95, 0.85, 0.7, 0.6, 0.9)
    pattern_counts = Counter()
    for _ in range(30_000):
        true_label = 1 if rng.random() < 0.7 else -1
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[tuple(vote * (rng.random() < 0.8) for vote in votes)] += 1
    model = fit_label_model(pattern_counts, len(accuracies))
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.02
    )
    assert (
        model.probability((1, 0, -1, -1, 0)) > 0.5 > model.probability((-1, 0, 0, 1, 0))
    )


def test_filter_tolerates_one_negative_vote_but_not_several(spark):
    words = generate_text("junk", 90).split()
    repetitive_text = "\n".join(
        f"{generate_text(n, 30)}\nAgain.\nAgain." for n in range(3)
    )
    low_quality = [" | ".join(words), "### ".join(words), "!! ".join(words).upper()]
    texts = [
        repetitive_text,
        *low_quality,
        generate_text("short", 49),
        *(generate_text(n, 80) for n in range(10, 30)),
    ]
    docs_df = create_corpus_df(spark, make_doc_rows(texts) + edge_case_rows())
    scores = {row.doc_id: row for row in score_quality(docs_df).collect()}
    assert scores[0].kept and -1 in scores[0].votes
    assert not any(scores[n].kept or scores[n].base_failed for n in (1, 2, 3))
    assert scores[4].quality > 0.5 and not scores[4].kept
    filtered_df = drop_low_quality(docs_df)
    expected_ids = [0, *range(5, 25), None, None, 1004, 1005, 1005, 1006, 1006]
    assert collect_sorted_rows(filtered_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in expected_ids
    )
    assert_extra_columns_preserved(filtered_df)


def test_keeps_clean_corpus_and_handles_empty_input(spark):
    clean_df = create_corpus_df(
        spark, make_doc_rows(generate_text(n, 50 + n) for n in range(40))
    )
    assert drop_low_quality(clean_df).count() == 40
    assert score_quality(create_corpus_df(spark, [])).collect() == []


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, small):
    docs_df = queries.read_table(spark, small, "documents")
    plan = get_executed_plan(docs_df.select(measure(text_or_empty())))
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_predictions_match_held_out_labels(spark, medium):
    scores = {
        row.doc_id: row for row in queries.quality_verdicts(spark, medium).collect()
    }
    for doc in read_rows(medium, "documents"):
        assert tuple(scores[doc["doc_id"]])[1:7] == expected_metrics(doc["text"])
    labels = [
        row
        for row in read_rows(medium, "labels")
        if scores[row["doc_id"]].n_words >= 50
    ]
    assert sum(
        scores[row["doc_id"]].kept == row["quality"] for row in labels
    ) > 0.95 * len(labels)
