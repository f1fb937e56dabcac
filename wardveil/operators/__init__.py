"""Table-agnostic DataFrame transformations.

Each takes its column names as arguments and passes every other column through unchanged.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardveil.functions.lists import array_literal

Tables = dict[str, DataFrame]


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``allow_missing``, fill missing columns with null."""
    return reduce(lambda left, right: left.unionByName(right, allow_missing), dfs)


def constant_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding ``createDataFrame``'s Python workers."""
    struct = StructType.fromDDL(schema)
    records = array_literal(
        [dict(zip(struct.names, row)) for row in rows], struct.simpleString()
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(records))
