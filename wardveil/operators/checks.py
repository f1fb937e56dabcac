"""Data quality checks for constraints that SQL databases enforce but Parquet does not."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from wardveil.errors import DataValidationError
from wardveil.functions.lists import to_lossless_json, is_nested
from wardveil.functions.measures import total
from wardveil.operators import union_all


class ForeignKey(NamedTuple):
    """A foreign key from ``child.column`` to ``parent.parent_column``."""

    child: str
    column: str
    parent: str
    parent_column: str

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column}"


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Keys containing nulls are ignored."""
    keys = df.select(*columns).dropna()
    key_counts = keys.groupBy(*columns).agg(F.count("*").alias("row_count"))
    return key_counts.filter(F.col("row_count") > 1)


def expect_unique(df: DataFrame, columns: Sequence[str], label: str) -> None:
    """Raise ``DataValidationError`` on duplicate keys. The message omits values, which are PII."""
    duplicate_count = check_unique(df, columns).count()
    if duplicate_count:
        raise DataValidationError(
            f"{label}: {duplicate_count} values of {', '.join(columns)} occur more than once"
        )


def _count_orphans_for_parent(
    tables: Mapping[str, DataFrame],
    parent_df: DataFrame,
    foreign_keys: Sequence[ForeignKey],
) -> DataFrame:
    key_dfs = [
        parent_df,
        *(tables[key.child].select(key.column) for key in foreign_keys),
    ]
    values = union_all(
        df.toDF("value").dropna().withColumn("side", F.lit(index))
        for index, df in enumerate(key_dfs)
    )
    value_counts = values.groupBy("value").agg(
        *(
            F.count_if(F.col("side") == index).alias(f"n{index}")
            for index in range(len(key_dfs))
        )
    )
    is_orphan = F.col("n0") == 0
    reports = (
        F.struct(
            F.lit(key.name).alias("child"),
            total(f"n{index}").alias("checked_rows"),
            total(f"n{index}", is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan & (F.col(f"n{index}") > 0)).alias("orphan_keys"),
        )
        for index, key in enumerate(foreign_keys, start=1)
    )
    return value_counts.agg(F.array(*reports).alias("reports")).select(
        F.inline("reports")
    )


def check_foreign_keys(
    tables: Mapping[str, DataFrame],
    foreign_keys: Iterable[ForeignKey],
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Count the checked rows, orphan rows and distinct orphan values for each foreign key.

    Parent tables come from ``parents`` if given, otherwise from ``tables``. Instead of joining, a
    single aggregation counts values across a parent and all its children. This scans the parent
    once, and partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    parents = tables if parents is None else parents
    keys_by_parent = defaultdict(list)
    for key in foreign_keys:
        keys_by_parent[key.parent, key.parent_column].append(key)
    return union_all(
        _count_orphans_for_parent(tables, parents[parent].select(column), keys)
        for (parent, column), keys in keys_by_parent.items()
    )


def row_counts(tables: Mapping[str, DataFrame], column: str = "row_count") -> DataFrame:
    """Return a DataFrame with each ``table_name`` and its row count."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias(column))
        for name, df in tables.items()
    )


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Collect the row count of each table in a single query."""
    return dict(row_counts(tables).collect()) if tables else {}


def compute_table_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, null cells and text characters per table, to reconcile a copy with its source."""

    def compute_stats(name: str, df: DataFrame) -> DataFrame:
        string_cols = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
        null_counts = (F.count_if(F.col(column).isNull()) for column in df.columns)
        char_counts = (total(F.length(column)) for column in string_cols)
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            sum(null_counts, F.lit(0)).cast("bigint").alias("null_cells"),
            sum(char_counts, F.lit(0)).cast("bigint").alias("text_chars"),
        )

    return union_all(compute_stats(name, df) for name, df in tables.items())


def content_hash(fields: Sequence[StructField]) -> Column:
    """Hash the given columns. Unlike plain ``xxhash64``, this is sensitive to null positions."""
    hash_inputs = []
    for field in fields:
        value = F.col(field.name)
        hash_inputs += [
            value.isNull(),
            to_lossless_json(value) if is_nested(field.dataType) else value,
        ]
    return F.xxhash64(*hash_inputs)


def compare_rows(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return a single row with counts of added, removed, changed and unchanged keys.

    Only columns present in both DataFrames are compared, and hashes are shuffled instead of full
    rows. Rows with the same key within a DataFrame are assumed to be exact duplicates.
    """
    row_hash = content_hash(
        [field for field in old_df.schema if field.name in new_df.columns]
    )
    hashed_dfs = (
        old_df.select(*key_cols, row_hash.alias("old")),
        new_df.select(*key_cols, row_hash.alias("new")),
    )
    old_hash, new_hash = F.col("old"), F.col("new")
    return (
        union_all(hashed_dfs, allow_missing=True)
        .groupBy(*key_cols)
        .agg(F.max(old_hash).alias("old"), F.max(new_hash).alias("new"))
        .agg(
            F.count_if(old_hash.isNull()).alias("added"),
            F.count_if(new_hash.isNull()).alias("removed"),
            F.count_if(old_hash != new_hash).alias("changed"),
            F.count_if(old_hash == new_hash).alias("unchanged"),
        )
    )
