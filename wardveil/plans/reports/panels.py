"""Aggregation and formatting helpers shared by dashboard panels."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wardveil.functions.dates import Period
from wardveil.functions.measures import change_pct, total
from wardveil.operators.filters import filter_period
from wardveil.operators.ranking import (
    count_distinct_for_top,
    aggregate_by_dimensions,
    add_top_labels,
    get_top_groups,
)
from wardveil.plans.reports.books import ErpDataset, dimension_columns

TOP_N = 10


def shown(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns (default: all) and cast decimals to double, as a report's last step."""
    selected_df = df.select(*columns) if columns else df
    decimal_columns = (
        field.name
        for field in selected_df.schema
        if isinstance(field.dataType, DecimalType)
    )
    return selected_df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )


def month_start() -> Column:
    """Truncate ``line_date`` to the first day of the month."""
    return F.trunc("line_date", "month").alias("month_start")


def aggregate_monthly(
    lines_df: DataFrame, period: Period, measure_name: str
) -> DataFrame:
    """Sum the amount per calendar month, both over all time and within the period."""
    totals = (
        total("amount").alias(measure_name),
        total("amount", period.contains("line_date")).alias(f"period_{measure_name}"),
    )
    return shown(
        lines_df.filter(F.col("line_date").isNotNull())
        .groupBy(month_start())
        .agg(*totals)
    )


def filter_comparison_periods(lines_df: DataFrame, period: Period) -> DataFrame:
    """Filter lines to the current and previous periods, and add an ``is_current`` flag."""
    recent_df = filter_period(
        lines_df, "line_date", Period(period.last_day, 2 * period.days)
    )
    return recent_df.withColumn("is_current", period.contains("line_date"))


def scorecards(
    df: DataFrame, build_kpis: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Return one row per KPI with current value, previous value and percent change, in one scan.

    ``build_kpis`` takes a predicate selecting a period's rows and returns aggregates by KPI name.
    """
    current = build_kpis(F.col("is_current"))
    previous = build_kpis(~F.col("is_current"))
    kpi_structs = (
        F.struct(
            F.lit(name).alias("kpi"),
            current[name].cast("double").alias("current_value"),
            previous[name].cast("double").alias("previous_value"),
        )
        for name in current
    )
    return (
        df.agg(F.array(*kpi_structs).alias("cards"))
        .select(F.inline("cards"))
        .withColumn("change_pct", change_pct("current_value", "previous_value"))
    )


def with_labels(
    dataset: ErpDataset, top_df: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Add the ``label`` of each group in a top-N result."""
    return add_top_labels(
        top_df, dataset.labels(dimensions), ["dimension", "group_id"], "label"
    )


def leaders(
    dataset: ErpDataset,
    lines_df: DataFrame,
    dimensions: Sequence[str],
    measures: Mapping[str, Column],
    by: str,
    keep_null: Collection[str] = (),
) -> DataFrame:
    """Return the top groups per dimension, with their labels and distinct ``orders`` counts."""
    columns = dimension_columns(dimensions)
    top_df = get_top_groups(
        aggregate_by_dimensions(lines_df, columns, measures, keep_null), by, TOP_N
    )
    labeled_df = with_labels(dataset, top_df, dimensions)
    order_counts_df = count_distinct_for_top(
        labeled_df, lines_df, columns, "doc_id", "orders"
    )
    return shown(
        order_counts_df,
        "dimension",
        "rank_no",
        "group_id",
        "label",
        "orders",
        *measures,
    )


def select_document_columns(
    dataset: ErpDataset, top_df: DataFrame, *columns: str
) -> DataFrame:
    """Select columns from top-N documents, optionally including the joined ``partner_name``."""
    partner_names_df = dataset.table("res_partner").select("partner_id", "partner_name")
    documents_df = top_df.select(
        "partner_id", *(name for name in columns if name != "partner_name")
    )
    return shown(
        add_top_labels(documents_df, partner_names_df, ["partner_id"], "partner_name"),
        *columns,
    )
