"""Load encounter files for registered patients."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardveil import catalog
from wardveil.errors import require_settings
from wardveil.functions.conditions import first_label
from wardveil.functions.csv_fields import parse_strict_timestamp
from wardveil.functions.dates import as_timestamp_ntz
from wardveil.functions.text import empty_to_null, folded
from wardveil.operators.joins import lookup_join
from wardveil.operators.numbering import allocate_ids, get_max_id
from wardveil.plans.loading.journal import INSERTED, Journal
from wardveil.plans.loading.patients import import_patients
from wardveil.plans.loading.uploads import POSITION_COLUMNS, parse_lines
from wardveil.sources.scratch import Scratch
from wardveil.sources.store import Store

DEFAULT_LOCATION = "Main Clinic"

DETAIL_COLUMNS = ("encounter_datetime", "encounter_type", "location_name")

JOURNAL = Journal("encounter", ("patient_id", "encounter_id", *DETAIL_COLUMNS))


def get_patient_ids_by_card(patient_identifier: DataFrame) -> DataFrame:
    """Return the lowest ``patient_id`` for each ``card`` number, including voided identifiers."""
    by_card = patient_identifier.groupBy(folded("identifier").alias("card"))
    return by_card.agg(F.min("patient_id").alias("patient_id")).filter(
        F.col("card") != ""
    )


def judge_encounters(
    lines: DataFrame, patient_lookup: DataFrame, default_location: str
) -> DataFrame:
    """Parse and validate encounter lines, adding ``patient_id``, the detail columns and ``status``."""
    lines = parse_lines(lines, "encounter").withColumns(
        {
            "card": folded("identifier"),
            "encounter_datetime": parse_strict_timestamp("time"),
            "location_name": F.coalesce(
                empty_to_null("location_name"), F.lit(default_location)
            ),
        }
    )
    error_conditions = {
        "malformed": F.col("malformed"),
        "unknown_patient": F.col("patient_id").isNull(),
        "bad_value": (F.col("encounter_type") == "")
        | F.col("encounter_datetime").isNull(),
    }
    resolved = lookup_join(lines, patient_lookup, "card", POSITION_COLUMNS)
    return resolved.withColumn("status", first_label(error_conditions, INSERTED))


def _with_location_ids(encounters: DataFrame, master_data: DataFrame) -> DataFrame:
    locations_by_name = catalog.entries(master_data, "location").groupBy(
        folded("entry_name").alias("place")
    )
    location_lookup = locations_by_name.agg(F.min("row_id").alias("location_id"))
    with_join_key = encounters.withColumn("place", folded("location_name"))
    return lookup_join(with_join_key, location_lookup, "place", "encounter_id").drop(
        "place"
    )


def import_encounters(
    store: Store,
    uploads: DataFrame,
    today: date,
    default_location: str = DEFAULT_LOCATION,
) -> DataFrame:
    """Append the encounters of registered patients, and return the outcome of each line.

    The location name is always stored. ``location_id`` is set if the name is in ``master_data``.
    """
    require_settings(default_location=default_location)
    patient_lookup = get_patient_ids_by_card(store.read("patient_identifier"))
    is_valid = F.col("status") == INSERTED
    with Scratch(store.spark) as scratch, store.draft() as draft:
        load = JOURNAL.begin(draft, uploads, scratch)
        validated = judge_encounters(load.pending, patient_lookup, default_location)
        max_id = get_max_id(store.read("encounter"), "encounter_id")
        validated = allocate_ids(
            validated, "encounter_id", POSITION_COLUMNS, scratch, max_id, is_valid
        )
        new_rows = validated.filter(is_valid).select(
            *JOURNAL.values, as_timestamp_ntz(today).alias("date_created")
        )
        if "master_data" in store:
            new_rows = _with_location_ids(new_rows, store.read("master_data"))
        load.write(validated, append={"encounter": new_rows})
    return JOURNAL.load_outcomes(store)


def import_patients_then_encounters(
    store: Store,
    patient_uploads: DataFrame,
    encounter_uploads: DataFrame,
    today: date,
    default_location: str = DEFAULT_LOCATION,
) -> DataFrame:
    """Load and commit patients, then load their encounters and return the encounter outcomes."""
    require_settings(default_location=default_location)
    import_patients(store, patient_uploads, today)
    return import_encounters(store, encounter_uploads, today, default_location)
