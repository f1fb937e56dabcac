"""Queries that run the purge jobs and summarize their output."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardveil import catalog
from wardveil.functions.conditions import any_of
from wardveil.functions.lists import array_length
from wardveil.operators import union_all
from wardveil.operators.checks import row_counts
from wardveil.plans.defaults import preview_target
from wardveil.plans.purging import cascade, erase, purge, subset
from wardveil.session import run_concurrently
from wardveil.sources.scratch import Scratch
from wardveil.sources.store import Store, read_tables

CASCADE_ROOTS = ("mail_message", "mail_followers", "res_partner")


def _select_remaining_rows(
    df: DataFrame, kind: str, id_column: str, **extra_columns: Column
) -> DataFrame:
    columns = (expr.alias(name) for name, expr in extra_columns.items())
    return df.select(
        F.lit(kind).alias("kind"), F.col(id_column).alias("row_id"), *columns
    )


def _select_remaining_feeds(
    tables: Mapping[str, DataFrame], database: str
) -> DataFrame:
    in_database = F.col("db_name") == database
    events_df = tables["event_records"].filter(in_database)
    markers_df = catalog.entries(tables["master_data"], "marker").filter(in_database)
    return (
        _select_remaining_rows(events_df, "event", "event_id", label=F.col("category"))
        .distinct()
        .union(
            _select_remaining_rows(
                markers_df, "marker", "row_id", label=F.col("entry_name")
            )
        )
    )


def purge_patient_data(spark: SparkSession, source: str) -> DataFrame:
    """Purge all three databases, and count each table's rows before and after."""
    purged = purge.purge_patient_data(spark, source, preview_target(spark))
    before_df = row_counts(
        read_tables(spark, source, catalog.ALL_TABLES), "rows_before"
    )
    return before_df.join(row_counts(purged, "rows_after"), "table_name")


def preview_purge(spark: SparkSession, source: str) -> DataFrame:
    """Dry-run a purge, counting the records it would remove or change in each table."""
    return purge.preview(read_tables(spark, source, catalog.ALL_TABLES))


def purge_clinical(spark: SparkSession, source: str) -> DataFrame:
    """Purge the clinical database, and list remaining people, names, events, cursors and beds."""
    purged = purge.purge_patient_data(
        spark, source, preview_target(spark), ["clinical"]
    )
    person_df = _select_remaining_rows(
        purged["person"],
        "person",
        "person_id",
        is_patient=F.col("is_patient"),
        address_count=array_length("addresses"),
        attribute_count=array_length("attributes"),
    )
    beds_df = catalog.entries(purged["master_data"], "bed")
    remaining_dfs = (
        person_df,
        _select_remaining_rows(purged["person_name"], "name", "person_name_id"),
        _select_remaining_feeds(purged, "clinical").drop("label"),
        _select_remaining_rows(
            beds_df, "bed", "row_id", bed_status=F.col("entry_value")
        ),
    )
    return union_all(remaining_dfs, allow_missing=True)


def purge_lab(spark: SparkSession, source: str) -> DataFrame:
    """Purge the lab database, and list remaining people, events and cursors."""
    purged = purge.purge_patient_data(spark, source, preview_target(spark), ["lab"])
    person_df = _select_remaining_rows(
        purged["lab_person"],
        "person",
        "lab_person_id",
        label=F.col("last_name"),
        has_patient_record=any_of(
            F.col(name).isNotNull() for name in purge.LAB_PATIENT_COLUMNS
        ),
        detail_count=array_length("identities") + array_length("address_lines"),
    )
    return union_all(
        [person_df, _select_remaining_feeds(purged, "lab")], allow_missing=True
    )


def purge_erp(
    spark: SparkSession, source: str, drop_categories: Collection[str] = ()
) -> DataFrame:
    """Purge the ERP database, and list remaining partners, lines, events and cursors."""
    purged = purge.purge_patient_data(
        spark, source, preview_target(spark), ["erp"], drop_categories
    )
    partners_df = _select_remaining_rows(
        purged["res_partner"],
        "partner",
        "partner_id",
        label=F.col("partner_name"),
        address_count=array_length("addresses"),
    )
    lines_df = _select_remaining_rows(
        purged["erp_line"], "line", "line_id", label=F.col("fact")
    )
    return union_all(
        [partners_df, lines_df, _select_remaining_feeds(purged, "erp")],
        allow_missing=True,
    )


def erase_voided_patients(spark: SparkSession, source: str) -> DataFrame:
    """Erase voided patients, and list every record deleted as a result."""
    return erase.erase_voided_patients(spark, source, preview_target(spark))[
        erase.ERASED
    ]


def extract_demo_subset(
    spark: SparkSession, source: str, one_in: int = 10
) -> DataFrame:
    """Extract a demo snapshot, and count its records per sampled patient."""
    sampled_tables = subset.extract_demo_subset(
        spark, source, preview_target(spark), one_in
    )
    return subset.count_records_per_person(sampled_tables)
