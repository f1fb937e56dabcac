"""Distributed, gapless row numbering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardveil.functions import ColumnOrName
from wardveil.functions.conditions import holds
from wardveil.functions.lists import array_literal
from wardveil.operators.joins import lookup_join
from wardveil.sources.scratch import Scratch

# ``monotonically_increasing_id`` stores the partition ID above this many bits of row position.
_POSITION_BITS = 33


def get_max_id(df: DataFrame, column: str) -> int:
    """Return the maximum value of an ID column, or 0 if there is none."""
    return df.agg(F.coalesce(F.max(column), F.lit(0))).first()[0]


def allocate_ids(
    df: DataFrame,
    column: str,
    order_by: Sequence[ColumnOrName],
    scratch: Scratch,
    offset: int = 0,
    where: Column | None = None,
) -> DataFrame:
    """Assign consecutive IDs from ``offset + 1`` in ``order_by`` order, which must have no ties.

    Rows that don't match ``where`` get null and do not consume an ID.

    A global ``row_number`` runs in a single task. Instead, rows are range-partitioned and numbered
    within each partition, with offsets derived from the partition counts. Range boundaries are
    sampled and can change on recomputation, so the sorted rows are materialized before counting.
    """
    sorted_df = scratch.keep(
        df.withColumn("_counted", F.lit(True) if where is None else holds(where))
        .repartitionByRange(*order_by)
        .sortWithinPartitions(F.desc("_counted"), *order_by)
        .withColumn("_serial", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_serial", _POSITION_BITS).cast("int")
    position = F.col("_serial").bitwiseAND(2**_POSITION_BITS - 1)
    row_counts = dict(
        sorted_df.filter("_counted").groupBy(partition_id).count().collect()
    )
    ordered_counts = (row_counts.get(i, 0) for i in range(max(row_counts, default=0)))
    start_ids = array_literal(
        list(accumulate(ordered_counts, initial=offset + 1)), "bigint"
    )
    new_id = F.when(F.col("_counted"), F.get(start_ids, partition_id) + position)
    return sorted_df.withColumn(column, new_id).drop("_counted", "_serial")


def number_within_groups(
    df: DataFrame,
    column: str,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    scratch: Scratch,
) -> DataFrame:
    """Number the rows of each group from 1, without shuffling a whole group to a single task."""
    numbered_df = allocate_ids(df, column, [*group_by, *order_by], scratch)
    numbered_df = numbered_df.withColumn("_group", F.struct(*group_by))
    start_ids_df = numbered_df.groupBy("_group").agg(F.min(column).alias("_first"))
    joined_df = lookup_join(numbered_df, start_ids_df, "_group", column)
    return joined_df.withColumn(column, F.col(column) - F.col("_first") + 1).drop(
        "_group", "_first"
    )
