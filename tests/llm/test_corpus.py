"""Tests for keying input rows and preserving their columns through a job."""

from pyspark.sql import functions as F

from tests.llm.support import create_corpus_df, edge_case_rows, collect_sorted_rows
from tests.support import create_df, tables_equal
from wardveil.llm.corpus import KEY, KeyedCorpus, key_columns


def test_restore_returns_original_rows(spark):
    docs = create_corpus_df(spark, edge_case_rows())
    corpus = KeyedCorpus(docs)
    assert tables_equal(corpus.restore(corpus.rows), docs)


def test_result_column_replaces_input_column_case_insensitively(spark):
    docs = create_df(
        spark, "N_Words string, doc_id int, text string", [("theirs", 1, "a b")]
    )
    corpus = KeyedCorpus(docs)
    result = corpus.restore(corpus.rows, {"score": F.lit(0.5), "n_words": F.lit(2)})
    assert result.columns == [*docs.columns, "score"] and collect_sorted_rows(
        result
    ) == [(2, 1, "a b", 0.5)]


def test_only_duplicate_rows_share_a_key(spark):
    keys = create_corpus_df(spark, edge_case_rows()).select(*key_columns())
    assert keys.dropna(subset=KEY).distinct().count() == len(set(edge_case_rows()))
