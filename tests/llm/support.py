"""Test helpers for building small corpora and checking results. All text is synthetic."""

import random
import re
from collections.abc import Iterable
from hashlib import sha256

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, collect_tuples
from wardveil.llm import load_reference_sql

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the jobs use internally, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "id_hash text_hash _carried_0 _place _salt anchor spans cleaned cut line site node digest"
    " component size copies copy mixture votes kept quality start shingle window runs a.b `"
).split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate sentences of random words. Different seeds are very unlikely to share a sentence."""
    rng = random.Random(str(seed))
    letters = "etaoinsrhldcum"
    words = ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)]
    return " ".join(
        f"{word}." if (n_words - n) % 9 == 1 else word for n, word in enumerate(words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def make_doc_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [(doc_id, text, "en", f"site{doc_id}") for doc_id, text in enumerate(texts)]


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, and duplicate IDs and rows."""
    duplicate_row = (1005, generate_text("repeated", 70), "en", "b")
    return [
        (None, generate_text("no id", 60), "en", "a"),
        (None, generate_text("no id either", 60), None, None),
        (None, None, None, None),
        (1001, None, "en", "a"),
        (1002, "", "en", "a"),
        (1003, " \t\n\r\n ", "de", None),
        (1004, generate_text("long", 60_000), "en", "b"),
        duplicate_row,
        duplicate_row,
        (1006, generate_text("one id", 55), "de", "c"),
        (1006, generate_text("two texts", 55), "de", "c"),
        (-7, "x" * 70_000 + " ñ 日本語 😀\x00 İ <|endoftext|>\n", "en", ""),
    ]


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = True
) -> DataFrame:
    """Create a corpus DataFrame, by default with extra columns that conflict with internal names."""
    extra_columns = [
        F.lit(name).alias(name) for name in CONFLICTING_COLUMNS if clashing
    ]
    return create_df(spark, SCHEMA, rows).select("*", *extra_columns)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(collect_tuples(result, *columns))


def assert_extra_columns_preserved(result: DataFrame) -> None:
    row = result.first().asDict()
    assert [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, sf_dir: str
) -> None:
    """Assert that the result's leading columns match the schema and rows of the reference query."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sf_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(load_reference_sql(query_name)))
    actual = result.toArrow().select(range(expected.num_columns))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert sorted(actual.to_pylist(), key=repr) == sorted(
        expected.to_pylist(), key=repr
    )
