"""Test repeated passage removal against a brute-force count of all word n-grams."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_matches_reference_sql,
    create_corpus_df,
    sort_rows,
    make_doc_rows,
    edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import NO_BROADCAST, settings
from wardveil.llm import queries
from wardveil.llm.arrays import ranges
from wardveil.llm.relative_lz import ReferenceBlock
from wardveil.llm.substrings import remove_repeated_passages
from wardveil.llm.words import Words


def covered_words(texts: list[str | None], window: int) -> list[set[int]]:
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in map(words_of, texts)
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        for ngrams in ngrams_by_doc
    ]


def assert_equals_brute_force(result_df, rows, window):
    expected = []
    for (doc_id, text, *_), covered in zip(
        rows, covered_words([row[1] for row in rows], window)
    ):
        remaining_words = [
            word for i, word in enumerate(words_of(text)) if i not in covered
        ]
        expected.append(
            (
                doc_id,
                len(words_of(text)),
                len(covered),
                sorted(covered),
                remaining_words,
            )
        )
    actual = (
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            [i for span in row.removed_spans for i in range(*span)],
            words_of(row.text),
        )
        for row in result_df.collect()
    )
    assert sort_rows(actual) == sort_rows(expected)


@examples(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=1, max_size=40), min_size=1, max_size=5),
    st.integers(1, 9),
)
def test_lz_parse_finds_exactly_the_repeated_ngrams(strings, window):
    texts = [" ".join(text) for text in strings]
    block = ReferenceBlock(Words(pa.array(texts)), window)
    starts, ends = block.repeated_spans()
    covered = zip(block.bounds, covered_words(texts, window))
    expected = {doc_offset + i for doc_offset, positions in covered for i in positions}
    assert set(ranges(starts, ends - starts)) == expected


def test_finds_ngram_spanning_two_short_factors():
    block = ReferenceBlock(Words(pa.array(["a b c d e", "a b c", "b c d e"])), 4)
    starts, lengths = block.factors()
    assert (starts[:2].tolist(), lengths[:2].tolist()) == ([0, 3], [3, 2])
    assert [offsets[0] for offsets in block.repeated_spans()] == [1, 5]


def test_window_size_boundary_and_edge_cases(spark):
    exact = generate_text("exact", 35)
    short = generate_text("short", 34)
    intra_doc = generate_text("own", 50)
    texts = [
        f"{generate_text(n, 40)}\n{exact}  {generate_text(-n, 3)} {short} end{n}"
        for n in (1, 2)
    ]
    texts += [
        exact.replace(" ", "\t"),
        f"{intra_doc} between {intra_doc}",
        "echo " * 500,
        "echo2 " * 35,
    ]
    rows = make_doc_rows(texts) + edge_case_rows()
    result_df = remove_repeated_passages(create_corpus_df(spark, rows))
    assert_equals_brute_force(result_df, rows, 35)
    assert_extra_columns_preserved(result_df)
    texts = dict(result_df.select("doc_id", "text").collect())
    assert texts[0] == f"{generate_text(1, 40)}\n{generate_text(-1, 3)} {short} end1"
    assert (texts[2], texts[1001], texts[1002], texts[1003]) == (
        "",
        None,
        "",
        " \t\n\r\n ",
    )


@pytest.mark.parametrize("window", [1, 8, 35])
def test_self_overlapping_repeats(spark, window):
    rng = random.Random(window)
    texts = [
        " ".join(
            (generate_text(n, rng.randint(1, window)).split() * 99)[
                : window + rng.randint(0, 30)
            ]
        )
        for n in range(300)
    ]
    texts += [
        " ".join(rng.choices([f"a{n}", f"b{n}"], (9, 1), k=90)) for n in range(100)
    ]
    rows = make_doc_rows(texts)
    assert_equals_brute_force(
        remove_repeated_passages(create_corpus_df(spark, rows), window), rows, window
    )


def test_skewed_anchors_preserve_all_matches(spark):
    rng = random.Random(4)
    boilerplate = generate_text("banner", 30)
    texts = [
        f"{generate_text(rng.randrange(150), 9)} {boilerplate} {generate_text(rng.randrange(150), 20)}"
        for _ in range(120)
    ]
    rows = make_doc_rows(texts) + [(7, generate_text("many", 40), "en", "a")] * 30
    with settings(
        spark, NO_BROADCAST | {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        result_df = remove_repeated_passages(create_corpus_df(spark, rows), crowd=8)
        assert_equals_brute_force(result_df, rows, 35)


def test_empty_input_and_invalid_config(spark):
    assert remove_repeated_passages(create_corpus_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove_repeated_passages(create_corpus_df(spark, []), crowd=1)


def test_query_matches_reference_sql(spark, small):
    assert_matches_reference_sql(
        queries.repeated_passages(spark, small), "repeated_passages", small
    )
