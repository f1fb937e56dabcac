"""Filter report rows by period or by related records across any number of joins."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from wardveil.functions.dates import Period
from wardveil.operators.joins import keep_matching


class JoinStep(NamedTuple):
    """A join from ``column`` in the current DataFrame to ``key`` in ``table``."""

    column: str
    table: DataFrame
    key: str
    row_id: str


def filter_period(
    df: DataFrame, column: str, period: Period, offset: int = 0
) -> DataFrame:
    """Return the rows within ``period``. An offset of -1 selects the previous period."""
    return df.filter(period.shifted(offset).contains(column))


def filter_by_relation(
    df: DataFrame, row_id: str, join_path: Sequence[JoinStep], condition: Column
) -> DataFrame:
    """Return the rows linked through ``join_path`` to at least one record matching ``condition``.

    The path is evaluated in reverse with semi joins, so one-to-many steps never duplicate rows.
    """
    if not join_path:
        return df.filter(condition)
    step, *remaining_steps = join_path
    matched_df = filter_by_relation(step.table, step.row_id, remaining_steps, condition)
    return keep_matching(df, step.column, matched_df.select(step.key), row_id)
