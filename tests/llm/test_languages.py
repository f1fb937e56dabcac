"""Test language identification on synthetic language mixtures and held-out documents."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    assert_extra_columns_preserved,
    create_corpus_df,
    make_doc_rows,
    edge_case_rows,
    collect_sorted_rows,
)
from tests.support import read_rows
from wardveil.llm import queries
from wardveil.llm.languages import identify_languages, train_language_model

SYLLABLES = {
    "aa": "ka ta ma ri no su la".split(),
    "bb": "sch ün ber en st la ei".split(),
    "cc": "да не ст ов ра ли ко".split(),
}


def generate_multilingual_text(seed: object, **word_counts: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for lang, count in word_counts.items()
        for _ in range(count)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_multilingual_text(n, **{lang: 200}), lang, "a")
        for n in range(5)
        for lang in SYLLABLES
    ]
    rows += [
        (1, "unlabelled", None, "a"),
        (None, None, "aa", None),
        (2, "1 2 3", "wordless", "a"),
    ]
    return train_language_model(create_corpus_df(spark, rows))


def test_identifies_languages_and_their_proportions(spark, model):
    mixtures = [
        {"aa": 200},
        {"bb": 140, "aa": 60},
        {"cc": 100, "aa": 60, "bb": 40},
        {"bb": 3},
    ]
    mixtures += [{"aa": 20_000, "cc": 40_000}]
    texts = [
        generate_multilingual_text(n, **word_counts)
        for n, word_counts in enumerate(mixtures)
    ] + [generate_multilingual_text(9, aa=300, cc=1)]
    result = (
        identify_languages(create_corpus_df(spark, make_doc_rows(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    for row, word_counts in zip(result, mixtures):
        proportions = {
            lang: count / sum(word_counts.values())
            for lang, count in word_counts.items()
        }
        assert dict(row.languages) == pytest.approx(proportions, abs=0.03)
        assert row.lang_pred == max(word_counts, key=word_counts.get)
        assert row.score == pytest.approx(proportions[row.lang_pred], abs=0.05)
    assert dict(result[-1].languages) == {"aa": 1.0} and result[-1].score < 1


def test_edge_case_rows(spark, model):
    rows = make_doc_rows(["12 + 3", "😀 «…»", "日"]) + edge_case_rows()
    result = identify_languages(create_corpus_df(spark, rows), model)
    assert model.languages == tuple(SYLLABLES) and result.count() == len(rows)
    for row in result.collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.languages) == ("und", 0, [])
    assert_extra_columns_preserved(result)


def test_empty_training_or_prediction_input(spark, model):
    assert identify_languages(create_corpus_df(spark, []), model).collect() == []
    empty_model = train_language_model(create_corpus_df(spark, []))
    result = identify_languages(
        create_corpus_df(spark, make_doc_rows(["words"])), empty_model
    )
    assert collect_sorted_rows(result, "lang_pred", "score") == [("und", 0.0)]


def test_held_out_accuracy_with_masked_labels(spark, medium, tmp_path):
    docs = read_rows(medium, "documents")
    held_out_ids = {
        doc["doc_id"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1
    }
    masked_docs = [
        doc | {"lang": "hidden"} if doc["doc_id"] in held_out_ids else doc
        for doc in docs
    ]
    pq.write_table(pa.Table.from_pylist(masked_docs), tmp_path / "documents.parquet")
    predictions = queries.language_predictions(spark, str(tmp_path))
    predictions_by_id = {row.doc_id: row for row in predictions.collect()}
    assert {
        doc_id for doc_id, row in predictions_by_id.items() if row.held_out
    } == held_out_ids
    is_correct = [
        predictions_by_id[doc["doc_id"]].lang_pred == doc["lang"]
        for doc in docs
        if doc["doc_id"] in held_out_ids
    ]
    assert sum(is_correct) > 0.97 * len(is_correct)
