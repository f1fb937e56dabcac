"""Load flat patient files into person, name, identifier and address records."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardveil.catalog import DEFAULT_LOCATION_ID, NAME_COLUMNS, primary_identifier_type
from wardveil.functions.conditions import any_of, first_label
from wardveil.functions.text import empty_to_null, folded, initial
from wardveil.operators import Tables
from wardveil.operators.joins import flag_first
from wardveil.operators.numbering import allocate_ids
from wardveil.plans.loading import people
from wardveil.plans.loading.journal import INSERTED, Journal
from wardveil.plans.loading.uploads import POSITION_COLUMNS, parse_lines
from wardveil.sources.scratch import Scratch
from wardveil.sources.store import Store

_ADDRESS_COLUMNS = ("district", "province")

# Identifier type for loaded patients when no primary type is configured.
FALLBACK_IDENTIFIER_TYPE = 1

JOURNAL = Journal(
    "patient",
    (
        "person_id",
        "identifier",
        *NAME_COLUMNS,
        "gender",
        "birthdate",
        *_ADDRESS_COLUMNS,
    ),
)


def validate_patients(
    lines: DataFrame, patient_identifier: DataFrame, today: date
) -> DataFrame:
    """Normalize parsed patient lines and add a ``status``. The birthdate is estimated from the age."""
    has_valid_age = F.col("age").rlike(r"\A[0-9]{1,3}\z")
    error_conditions = {
        "malformed": F.col("malformed"),
        "blank_key": F.col("identifier") == "",
        "bad_value": ~has_valid_age,
    }
    lines = lines.withColumn("card", folded("identifier"))
    existing_cards = patient_identifier.select(folded("identifier"))
    lines = flag_first(
        lines,
        "card",
        POSITION_COLUMNS,
        "is_new",
        ~any_of(error_conditions.values()),
        existing_cards,
    )
    age_years = F.when(has_valid_age, F.col("age").try_cast("int"))
    return lines.withColumns(
        {
            "status": first_label(
                {**error_conditions, "duplicate": ~F.col("is_new")}, INSERTED
            ),
            "gender": initial("gender"),
            "birthdate": F.add_months(F.lit(today), -12 * age_years),
            **{
                name: empty_to_null(name) for name in (*NAME_COLUMNS, *_ADDRESS_COLUMNS)
            },
        }
    )


def split_person_rows(
    patients: DataFrame, identifier_type: Column, today: date
) -> Tables:
    """Split patient lines with allocated IDs into per-table records linked by ``person_id``."""
    patients = patients.withColumns(people.audit_columns(today))
    address = F.struct(*_ADDRESS_COLUMNS, *people.current_flags(), "date_created")
    return {
        "person": patients.select(
            "person_id",
            people.derive_uuid("person_id"),
            "gender",
            "birthdate",
            F.lit(1).alias("birthdate_estimated"),
            F.lit(True).alias("is_patient"),
            F.lit(False).alias("is_provider"),
            F.lit(0).alias("voided"),
            "date_created",
            F.array(address).alias("addresses"),
        ),
        "person_name": patients.select(
            "person_name_id", "person_id", *NAME_COLUMNS, *people.current_flags()
        ),
        "patient_identifier": patients.select(
            "patient_identifier_id",
            F.col("person_id").alias("patient_id"),
            "identifier",
            identifier_type.cast("bigint").alias("identifier_type"),
            F.lit(DEFAULT_LOCATION_ID).cast("bigint").alias("location_id"),
            *people.current_flags(),
            "creator",
            "date_created",
            people.derive_uuid("patient_identifier_id"),
        ),
    }


def import_patients(store: Store, uploads: DataFrame, today: date) -> DataFrame:
    """Register each patient whose identifier is new, and return the outcome of each line."""
    identifier_type = F.lit(FALLBACK_IDENTIFIER_TYPE)
    if "master_data" in store:
        primary_type = primary_identifier_type(store.read("master_data"))
        identifier_type = F.coalesce(primary_type, identifier_type)
    is_valid = F.col("status") == INSERTED
    with Scratch(store.spark) as scratch, store.draft() as draft:
        load = JOURNAL.begin(draft, uploads, scratch)
        lines = scratch.keep(parse_lines(load.pending, "patient"))
        validated = validate_patients(lines, store.read("patient_identifier"), today)
        validated = people.with_next_ids(
            allocate_ids(
                validated, "number", POSITION_COLUMNS, scratch, where=is_valid
            ),
            "number",
            store,
            person="person_id",
            person_name="person_name_id",
            patient_identifier="patient_identifier_id",
        )
        load.write(
            validated,
            split_person_rows(validated.filter(is_valid), identifier_type, today),
        )
    return JOURNAL.load_outcomes(store)
