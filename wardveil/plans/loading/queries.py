"""Entry points that run each load on a branch of the source, reading the ``upload_line`` table."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardveil.plans.defaults import TODAY, preview_target
from wardveil.plans.loading import (
    access,
    concepts,
    encounters,
    links,
    patients,
    ranges,
    staff,
    uploads,
)
from wardveil.sources.store import Store, scan_table

# Default seed data for a small clinic.
SEED_ENTITIES = {
    "visit_type": ("OPD", "IPD"),
    "location": ("General Ward",),
    "role": ("Doctor", "Nurse", "Registration clerk"),
}
SEED_PREFIX_LENGTHS = {"KVR": 9}
SEED_ROLES = ("Desk staff",)


def _prepare_preview(spark: SparkSession, source: str) -> tuple[Store, DataFrame]:
    store = Store(spark, source)
    return store.branch(preview_target(spark)), store.read("upload_line")


def validate_upload_files(spark: SparkSession, source: str) -> DataFrame:
    """Count the blank, broken, short, wide, good and repeated lines in each uploaded file."""
    return uploads.validate_files(scan_table(spark, source, "upload_line"))


def import_result_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Append the uploaded result limits, and return each line's outcome and inserted row."""
    return ranges.import_ranges(*_prepare_preview(spark, source)).drop("concept_uuid")


def upsert_result_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Upsert the uploaded result limits, and return each range marked inserted, updated or kept."""
    return ranges.upsert_ranges(*_prepare_preview(spark, source))


def mark_concepts_saleable(spark: SparkSession, source: str) -> DataFrame:
    """Mark the uploaded concepts as saleable, and return each line's outcome and resulting value."""
    outcomes = concepts.insert_missing_attribute(*_prepare_preview(spark, source))
    return outcomes.withColumnRenamed("value", concepts.SALEABLE)


def import_patient_files(
    spark: SparkSession, source: str, today: date = TODAY
) -> DataFrame:
    """Register the uploaded patients, and return each line's outcome and inserted person record."""
    return patients.import_patients(*_prepare_preview(spark, source), today)


def import_patients_then_encounters(
    spark: SparkSession,
    source: str,
    today: date = TODAY,
    default_location: str = encounters.DEFAULT_LOCATION,
) -> DataFrame:
    """Load the uploaded patients and then their encounters, and return the encounter outcomes."""
    store, lines = _prepare_preview(spark, source)
    return encounters.import_patients_then_encounters(
        store, lines, lines, today, default_location
    )


def seed_fresh_database(
    spark: SparkSession,
    source: str,
    today: date = TODAY,
    entities: Mapping[str, Sequence[str]] = SEED_ENTITIES,
) -> DataFrame:
    """Seed the uploaded staff and ``entities``, and return each line's outcome and inserted values."""
    return staff.seed_database(*_prepare_preview(spark, source), today, entities)


def link_setup_rows(
    spark: SparkSession,
    source: str,
    prefix_lengths: Mapping[str, int] = SEED_PREFIX_LENGTHS,
) -> DataFrame:
    """Assign the uploaded roles, privileges and tags, and return each line's outcome and IDs."""
    return links.link_setup_rows(*_prepare_preview(spark, source), prefix_lengths)
