"""Queries that train each model on one split of the data and apply it to the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardveil.functions.dates import Period, as_timestamp_ntz
from wardveil.operators.joins import lookup_join
from wardveil.plans.defaults import TODAY
from wardveil.plans.models.lead_times import fit_lead_times
from wardveil.plans.models.matching import propose_matches
from wardveil.plans.reports.books import filter_facts
from wardveil.plans.reports.dashboards import QUARTER_DAYS
from wardveil.sources.scratch import Scratch
from wardveil.sources.store import scan_table, read_tables

# One in every N known links is held out of training to evaluate the model's accuracy.
HOLD_OUT_EVERY = 5


def match_lab_patients(spark: SparkSession, source: str) -> DataFrame:
    """Propose a clinical person for each lab patient whose link is missing or held out."""
    tables = read_tables(spark, source, ["lab_person", "person", "person_name"])
    patients = tables["lab_person"].filter(F.col("lab_patient_id").isNotNull())
    uuid_lookup = (
        tables["person"].groupBy("uuid").agg(F.min("person_id").alias("person_id"))
    )
    links = lookup_join(
        patients.select("lab_person_id", "uuid"), uuid_lookup, "uuid", "lab_person_id"
    )
    scratch = Scratch(spark)
    links = scratch.keep(links.drop("uuid"))

    is_linked = F.col("person_id").isNotNull()
    is_training = is_linked & (F.col("lab_person_id") % HOLD_OUT_EVERY != 0)
    training_links = links.filter(is_training)
    requested_ids = links.filter(~is_training).select(
        "lab_person_id", is_linked.alias("held_out")
    )
    proposals = propose_matches(
        {**tables, "lab_person": patients}, training_links, scratch, requested_ids
    )
    return requested_ids.join(proposals, "lab_person_id", "left")


def predict_days_to_receive(
    spark: SparkSession, source: str, today: date = TODAY
) -> DataFrame:
    """Train on purchases before the last 90 days and predict lead times for all later ones."""
    lines = filter_facts(scan_table(spark, source, "erp_line"), "purchase")
    is_recent = F.col("line_date") >= as_timestamp_ntz(
        Period(today, QUARTER_DAYS).first_day
    )
    model = fit_lead_times(lines.filter(~is_recent), Scratch(spark))
    actual = F.col("days_to_receive").cast("double").alias("actual_days")
    return model.predict(lines.filter(is_recent)).select(
        "line_id", actual, "predicted_days"
    )
