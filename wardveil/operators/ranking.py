"""Top-k rankings. Each task keeps only its local top k rows before the shuffle."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardveil.functions import ColumnOrName
from wardveil.functions.conditions import all_of
from wardveil.functions.draws import KeyedRandom
from wardveil.functions.measures import safe_divide
from wardveil.operators.numbering import number_within_groups
from wardveil.sources.scratch import Scratch

# When k exceeds this threshold, Spark no longer applies the rank limit before the shuffle.
_RANK_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def get_top_records(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank: str = "rank_no"
) -> DataFrame:
    """Return the top ``k`` rows in the given order, with the rank as the first column."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias(rank), "*")


def get_top_records_per_group(
    df: DataFrame, within: str, order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows per ``within`` value with their ``rank_no``, in a single scan."""
    if k <= int(df.sparkSession.conf.get(_RANK_LIMIT_SETTING)):
        row_number = F.row_number().over(Window.partitionBy(within).orderBy(*order_by))
        ranked_df = df.withColumn("rank_no", row_number)
    else:
        ranked_df = number_within_groups(
            df, "rank_no", [within], order_by, Scratch(df.sparkSession)
        )
    other_columns = (name for name in df.columns if name != within)
    return ranked_df.filter(F.col("rank_no") <= k).select(
        within, F.col("rank_no").cast("int"), *other_columns
    )


def sample_k(df: DataFrame, key: str, k: int, rng: KeyedRandom) -> DataFrame:
    """Sample ``k`` rows without replacement, numbered by ``draw_no``."""
    return get_top_records(df, [rng.number("sample", key), key], k, rank="draw_no")


def explode_dimensions(df: DataFrame, dimensions: Mapping[str, str]) -> DataFrame:
    """Explode each row into one per ``dimension``, with that column's value as ``group_id``."""
    ids = F.create_map(
        *(c for name, key in dimensions.items() for c in (F.lit(name), F.col(key)))
    )
    return df.select("*", F.explode(ids).alias("dimension", "group_id"))


def aggregate_by_dimensions(
    df: DataFrame,
    dimensions: Mapping[str, str],
    measures: Mapping[str, Column],
    keep_null: Collection[str] = (),
) -> DataFrame:
    """Aggregate by each of several ID columns in a single scan.

    ``dimensions`` maps a name to a column. The result has one row per ``dimension`` and
    ``group_id``. Null IDs form a group only in the dimensions listed in ``keep_null``.
    """
    return (
        explode_dimensions(df, dimensions)
        .filter(
            F.col("group_id").isNotNull() | F.col("dimension").isin(list(keep_null))
        )
        .groupBy("dimension", "group_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )


def get_top_groups(
    df: DataFrame, by: str, k: int, within: str = "dimension"
) -> DataFrame:
    """Return the ``k`` largest groups per dimension, breaking ties by lowest ID, nulls last."""
    return get_top_records_per_group(
        df, within, [F.desc(by), F.asc_nulls_last("group_id")], k
    )


def count_distinct_for_top(
    top_df: DataFrame,
    df: DataFrame,
    dimensions: Mapping[str, str],
    column: str,
    name: str,
) -> DataFrame:
    """Add the distinct count of ``column`` to each group in ``top_df``.

    Distinct counts cannot be summed map-side, so only the values of the top groups are shuffled.
    """
    groups_df = top_df.alias("shown")
    members_df = explode_dimensions(df, dimensions).alias("members")
    keys_match = F.expr(
        "shown.dimension = members.dimension and shown.group_id <=> members.group_id"
    )
    matched_df = members_df.join(F.broadcast(groups_df), keys_match).select(
        "shown.*", f"members.{column}"
    )
    return matched_df.groupBy(*top_df.columns).agg(F.count_distinct(column).alias(name))


def add_share_of_total(
    top_df: DataFrame, groups_df: DataFrame, measure: str, name: str
) -> DataFrame:
    """Add each top group's share of the total across all groups in its dimension.

    The share is null if the group's measure is 0. There is one total per dimension.
    """
    totals_df = groups_df.groupBy("dimension").agg(F.sum(measure).alias("_total"))
    share = F.when(F.col(measure) != 0, safe_divide(measure, "_total"))
    return (
        top_df.join(F.broadcast(totals_df), "dimension")
        .withColumn(name, share)
        .drop("_total")
    )


def add_top_labels(
    top_df: DataFrame, labels_df: DataFrame, on: Sequence[str], label: str
) -> DataFrame:
    """Add a ``label`` column to top-k rows from a potentially very large lookup table.

    A left join can only broadcast its right side, so it would shuffle all labels. Instead, the k
    rows are broadcast in an inner join, and unmatched rows are restored with a union.
    Both references to ``top_df`` reuse its last shuffle, so it is computed only once.
    """
    ranked_df = top_df.alias("shown")
    lookup_df = labels_df.alias("named")
    keys_match = all_of(
        F.col(f"shown.{key}").eqNullSafe(F.col(f"named.{key}")) for key in on
    )
    matched_df = lookup_df.join(F.broadcast(ranked_df), keys_match).select(
        "shown.*", f"named.{label}"
    )
    return (
        matched_df.unionByName(top_df, allowMissingColumns=True)
        .groupBy(*top_df.columns)
        .agg(F.max(label).alias(label))
    )
