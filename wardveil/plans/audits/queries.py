"""Audit queries that run against a directory of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardveil import catalog
from wardveil.functions.draws import KeyedRandom
from wardveil.operators import checks
from wardveil.plans.audits import keys, linking, privacy, results
from wardveil.plans.defaults import PREVIEW_SECRET, TODAY
from wardveil.plans.loading.ranges import result_limits
from wardveil.sources.scratch import Scratch
from wardveil.sources.store import Store, scan_table, read_tables


def check_unique_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate keys that would interfere with masking, linking or loading."""
    return keys.find_duplicate_keys(read_tables(spark, source, keys.TABLES))


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Count the orphan rows for each foreign key."""
    table_names = (
        table for key in catalog.FOREIGN_KEYS for table in (key.child, key.parent)
    )
    return checks.check_foreign_keys(
        read_tables(spark, source, table_names), catalog.FOREIGN_KEYS
    )


def link_identities(spark: SparkSession, source: str) -> DataFrame:
    """Group all clinical, lab and ERP records by the person they belong to."""
    table_names = ("person", "patient_identifier", "lab_person", "res_partner")
    return linking.link_identities(
        read_tables(spark, source, table_names), Scratch(spark)
    )


def audit_unlinked_records(spark: SparkSession, source: str) -> DataFrame:
    """Return lab patients and partners whose names would remain unmasked, with the reason."""
    return linking.find_unlinked_records(read_tables(spark, source, linking.TABLES))


def reconcile_patient_copies(spark: SparkSession, source: str) -> DataFrame:
    """Return lab and ERP patient records that differ from the clinical record."""
    return linking.find_mismatched_copies(read_tables(spark, source, linking.TABLES))


def audit_identifier_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Return clinical notes and event payloads that would leak real card numbers after masking."""
    table_names = ("patient_identifier", "encounter", "event_records")
    return privacy.find_identifier_leaks(
        **read_tables(spark, source, table_names), scratch=Scratch(spark)
    )


def reidentification_risk(spark: SparkSession, source: str) -> DataFrame:
    """Measure the risk from gender, birth year and district, which masking barely changes."""
    return privacy.reidentification_risk(scan_table(spark, source, "person"))


def profile_identifying_columns(spark: SparkSession, source: str) -> DataFrame:
    """Profile the completeness, length and approximate cardinality of each PII column."""
    return privacy.profile_columns(read_tables(spark, source, privacy.PERSONAL_COLUMNS))


def flag_results_by_range(spark: SparkSession, source: str) -> DataFrame:
    """Flag numeric results against the limits for their test and the patient's gender and age."""
    store = Store(spark, source)
    tables = store.tables(["encounter", "person", "master_data"])
    return results.flag_results(**tables, limits=result_limits(store))
