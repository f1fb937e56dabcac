"""Shared utilities for corpus jobs: row keys, intermediate tables and restoring input columns.

Each job computes its results on narrow tables and joins them back to the texts once. The join key,
``KEY``, is never null, avoids skew from duplicate texts, and distinguishes rows that share an ID.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardveil.sources.scratch import Scratch

KEY = ["id_hash", "text_hash"]
KEY_SCHEMA = "id_hash bigint, text_hash bigint"

_LOW_FOOTPRINT_CONF = {
    # Without this, Spark retains unused shuffle files until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python is held in several copies, all off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def key_columns(*extra_cols: str) -> list[Column]:
    """Return the ``KEY`` expressions. ``extra_cols`` are hashed with the ID to distinguish rows."""
    return [
        F.xxhash64("doc_id", *extra_cols).alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def fingerprint(text: Column) -> Column:
    """Return a 128-bit hash of the text, so collisions are negligible at any corpus size."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def get_column_type(df: DataFrame, column: str) -> str:
    """Return the SQL type of a column."""
    return df.select(column).dtypes[0][1]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class KeyedCorpus:
    """A corpus with ``KEY`` added and input columns except ``text`` aliased to avoid collisions."""

    def __init__(self, docs: DataFrame, *extra_key_cols: str):
        self._names = {
            "text" if name.lower() == "text" else f"_carried_{i}": name
            for i, name in enumerate(docs.columns)
        }
        self.rows = docs.select("*", *key_columns(*extra_key_cols)).toDF(
            *self._names, *KEY
        )

    def one_per_key(self) -> DataFrame:
        """Deduplicate rows by ``KEY``, choosing the retained row deterministically."""
        tiebreaker = F.to_json(
            F.struct(*(name for name in self._names if name != "text"))
        )
        row_number = F.row_number().over(Window.partitionBy(*KEY).orderBy(tiebreaker))
        return (
            self.rows.withColumn("_place", row_number)
            .filter("_place = 1")
            .drop("_place")
        )

    def restore(
        self, df: DataFrame, results: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Restore the input columns and append ``results``, replacing columns of the same name."""
        results = results or {}
        original_cols = [
            results.get(name.lower(), F.col(alias)).alias(name)
            for alias, name in self._names.items()
        ]
        existing = {name.lower() for name in self._names.values()}
        new_cols = [
            value.alias(name) for name, value in results.items() if name not in existing
        ]
        return df.select(*original_cols, *new_cols)


@contextmanager
def lean(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup and small Arrow batches."""
    original_conf = {name: spark.conf.get(name) for name in _LOW_FOOTPRINT_CONF}
    try:
        for name, value in _LOW_FOOTPRINT_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class Workspace(Scratch):
    """Scratch space for steps that process corpus-sized data."""

    def keep(self, df: DataFrame) -> DataFrame:
        spark, path = df.sparkSession, self.path("table")
        with lean(spark):
            df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)


def drop_by_keys(docs: DataFrame, to_drop: DataFrame) -> DataFrame:
    """Drop the documents whose ``KEY`` appears in ``to_drop``.

    The keys are materialized first, so Spark knows their size and can broadcast them when they are
    small enough, avoiding a shuffle of the texts.
    """
    corpus = KeyedCorpus(docs)
    keys = Workspace(docs.sparkSession).keep(to_drop.select(*KEY))
    return corpus.restore(corpus.rows.join(keys, KEY, "left_anti"))
