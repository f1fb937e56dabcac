"""Reports across document types: filtering by dimension entry name and reconciling totals."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardveil.functions.conditions import first_label
from wardveil.functions.measures import total
from wardveil.operators.filters import JoinStep, filter_by_relation
from wardveil.plans.reports import panels
from wardveil.plans.reports.books import ErpDataset

TOTALLED_TYPES = ("sale", "purchase", "invoice")


def filter_documents_by_names(
    dataset: ErpDataset, names_by_dimension: Mapping[str, Collection[str]]
) -> DataFrame:
    """Return the period's documents that match one of the given entry names in each dimension."""
    headers_df = dataset.documents(None, F.lit(True))
    for dimension, entry_names in names_by_dimension.items():
        join_path, column = dataset.path_to(dimension)
        join_path = [
            *join_path,
            JoinStep(column, dataset.entries(dimension), "row_id", "row_id"),
        ]
        headers_df = filter_by_relation(
            headers_df, "doc_id", join_path, F.col("entry_name").isin(*entry_names)
        )
    return panels.shown(
        headers_df, "doc_id", "doc_type", "doc_name", "partner_id", "amount_untaxed"
    )


def reconcile_totals(documents_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return orders and invoices whose header and lines disagree, with the discrepancy type."""
    headers_df = documents_df.filter(F.col("doc_type").isin(*TOTALLED_TYPES)).select(
        "doc_id", "doc_type", F.col("amount_untaxed").alias("header_amount")
    )
    line_totals_df = (
        lines_df.filter(
            F.col("fact").isin(*TOTALLED_TYPES) & F.col("doc_id").isNotNull()
        )
        .groupBy("doc_id")
        .agg(F.count("*").alias("line_count"), total("amount").alias("line_amount"))
    )
    discrepancy_rules = {
        "no_header": F.col("doc_type").isNull(),
        "no_lines": F.col("line_count").isNull(),
        "mismatch": ~F.col("header_amount").eqNullSafe(F.col("line_amount")),
    }
    discrepancies_df = (
        headers_df.join(line_totals_df, "doc_id", "full")
        .withColumn("problem", first_label(discrepancy_rules))
        .filter(F.col("problem").isNotNull())
        .fillna({"line_count": 0})
    )
    return panels.shown(
        discrepancies_df,
        "doc_id",
        "problem",
        "header_amount",
        "line_count",
        "line_amount",
    )
