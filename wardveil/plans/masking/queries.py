"""Queries that run individual masking steps or full jobs and format the results for inspection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardveil import catalog
from wardveil.catalog import NAME_COLUMNS
from wardveil.functions.draws import KeyedRandom
from wardveil.functions.text import full_name
from wardveil.operators import masks, union_all
from wardveil.operators.details import unnest
from wardveil.operators.joins import lookup_join
from wardveil.operators.ranking import sample_k
from wardveil.plans.defaults import PREVIEW_SECRET, TODAY, preview_target
from wardveil.plans.masking import (
    note_names,
    refresh,
    release,
)
from wardveil.sources.csv_files import export_csv, load_typed_csv
from wardveil.sources.scratch import Scratch
from wardveil.sources.store import Store, scan_table, read_tables, write_tables

FIRST_REFRESH = date(2022, 8, 1)


def _publish_preview(table_name: str, df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return write_tables(spark, {table_name: df}, preview_target(spark))[table_name]


def refresh_masked_copy(
    spark: SparkSession,
    source: str,
    secret: str = PREVIEW_SECRET,
    today: date = TODAY,
    first_run_date: date = FIRST_REFRESH,
) -> DataFrame:
    """Load a masked person table, refresh it incrementally, and return the action per person."""
    person = scan_table(spark, source, "person")
    target_store = Store(spark, preview_target(spark))
    for cutoff_date in (first_run_date, today):
        refresh.refresh_people(
            person, target_store, KeyedRandom(secret), today, cutoff_date
        )
    joined = target_store.read("person").join(
        target_store.read(refresh.LAST_REFRESH), "person_id", "left"
    )
    preview = joined.select("person_id", "action", "uuid", "gender", "birthdate")
    return preview.fillna({"action": "kept"})


def sample_patients(
    spark: SparkSession,
    source: str,
    secret: str = PREVIEW_SECRET,
    sample_size: int = 100,
) -> DataFrame:
    """Return a reproducible random sample of patients for manually reviewing a masked copy."""
    patients = scan_table(spark, source, "person").filter("is_patient")
    demographics = patients.select("person_id", "uuid", "gender", "birthdate")
    return sample_k(demographics, "person_id", sample_size, KeyedRandom(secret))


def redact_names_in_notes(spark: SparkSession, source: str) -> DataFrame:
    """Return each note with patient and relative names redacted, plus its redaction count."""
    tables = note_names.redact_notes(spark, source, preview_target(spark))
    join_keys = ["encounter_id", "obs_pos"]
    notes = (
        unnest(tables["encounter"], "obs", "obs_pos")
        .select(*join_keys, "obs.value_text")
        .dropna()
    )
    return notes.join(tables[note_names.REDACTIONS], join_keys, "left").fillna(
        0, "redactions"
    )


def generalize_patient_release(spark: SparkSession, source: str) -> DataFrame:
    """Return the generalization level at which each patient satisfies k-anonymity with k = 5."""
    return release.release_patients(spark, source, preview_target(spark))


def identity_csv_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Export names and demographics as CSV for another database, then read the files back."""
    tables = read_tables(spark, source, ["person", "person_name"])
    people = tables["person"].select(
        "person_id", "uuid", "birthdate", F.col("death_date").cast("date"), "gender"
    )
    joined = lookup_join(
        tables["person_name"], people, "person_id", "person_name_id", "inner"
    )
    identities = joined.select(
        "person_name_id", "uuid", *NAME_COLUMNS, "birthdate", "death_date", "gender"
    )
    export_dir = preview_target(spark)
    export_csv(identities, export_dir)
    return load_typed_csv(spark, export_dir, identities.schema)
