"""Seed a fresh database with staff and their accounts, visit types, locations and roles."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardveil import catalog
from wardveil.functions.conditions import any_of, first_label
from wardveil.functions.draws import deterministic_uuid
from wardveil.functions.text import empty_to_null
from wardveil.operators import Tables, constant_rows
from wardveil.operators.joins import flag_first
from wardveil.operators.numbering import allocate_ids
from wardveil.plans.loading import people
from wardveil.plans.loading.journal import INSERTED, Journal
from wardveil.plans.loading.uploads import POSITION_COLUMNS, parse_lines
from wardveil.plans.masking.accounts import Credentials
from wardveil.sources.scratch import Scratch
from wardveil.sources.store import Draft, Store

_ID_COLUMNS = ("person_id", "person_name_id", "account_id")
_DETAIL_COLUMNS = ("given_name", "family_name", "gender")
_AUDIT_COLUMNS = ("creator", "date_created")

JOURNAL = Journal(
    "staff",
    (
        *_ID_COLUMNS,
        "login_name",
        "provider_identifier",
        *_DETAIL_COLUMNS,
        "uuid",
        *_AUDIT_COLUMNS,
    ),
)


def validate_staff(lines: DataFrame, user_account: DataFrame) -> DataFrame:
    """Parse and validate staff lines, adding the normalized values and a ``status``."""
    error_conditions = {
        "malformed": F.col("malformed"),
        "blank_key": F.col("login_name") == "",
    }
    lines = parse_lines(lines, "staff").withColumn("login", F.lower("login_name"))
    existing_logins = catalog.filter_accounts(user_account, "clinical_user").select(
        F.lower("login_name")
    )
    lines = flag_first(
        lines,
        "login",
        POSITION_COLUMNS,
        "is_new",
        ~any_of(error_conditions.values()),
        existing_logins,
    )
    return lines.withColumns(
        {
            "status": first_label(
                {**error_conditions, "duplicate": ~F.col("is_new")}, INSERTED
            ),
            "provider_identifier": F.upper("login_name"),
            **{name: empty_to_null(name) for name in _DETAIL_COLUMNS},
        }
    )


def build_staff_records(staff: DataFrame, credentials: Credentials | None) -> Tables:
    """Build person, name, provider and account records from staff lines with allocated IDs."""
    credential_fields = asdict(credentials) if credentials else {}
    columns_by_table = {
        ("person", "person_id"): (
            "gender",
            F.lit(0).alias("birthdate_estimated"),
            F.lit(False).alias("is_patient"),
            F.lit(True).alias("is_provider"),
            F.lit(0).alias("voided"),
        ),
        ("person_name", "person_name_id"): (
            "person_id",
            "given_name",
            "family_name",
            *people.current_flags(),
        ),
        ("provider", "provider_id"): ("person_id", "provider_identifier"),
        ("user_account", "account_id"): (
            F.lit("clinical_user").alias("account_kind"),
            "login_name",
            "person_id",
            *(F.lit(value).alias(name) for name, value in credential_fields.items()),
        ),
    }
    return {
        table: staff.select(
            id_column, *columns, people.derive_uuid(id_column), *_AUDIT_COLUMNS
        )
        for (table, id_column), columns in columns_by_table.items()
    }


def build_missing_entities(
    master_data: DataFrame, entities: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build rows with new IDs and UUIDs for the ``entities`` that are missing from ``master_data``."""
    unique_names = {
        (e, name.lower()): name for e, names in entities.items() for name in names
    }
    rows = [
        (entity, name, position)
        for position, ((entity, _), name) in enumerate(unique_names.items())
    ]
    requested = constant_rows(
        master_data.sparkSession, rows, "entity string, name string, place int"
    )
    existing_keys = master_data.select("entity", F.lower("entry_name").alias("key"))
    max_ids = master_data.groupBy("entity").agg(F.max("row_id").alias("last_id"))
    row_number = F.row_number().over(Window.partitionBy("entity").orderBy("place"))
    return (
        requested.withColumn("key", F.lower("name"))
        .join(existing_keys, ["entity", "key"], "left_anti")
        .join(max_ids, "entity", "left")
        .select(
            "entity",
            (F.coalesce("last_id", F.lit(0)) + row_number).alias("row_id"),
            F.lit("clinical").alias("db_name"),
            F.col("name").alias("entry_name"),
            deterministic_uuid("master_data", "entity", "last_id", "name").alias(
                "uuid"
            ),
        )
    )


def add_staff(
    draft: Draft,
    uploads: DataFrame,
    today: date,
    credentials: Credentials | None,
    scratch: Scratch,
) -> DataFrame:
    """Add the uploaded staff to a draft, and return their new accounts."""
    load = JOURNAL.begin(draft, uploads, scratch)
    is_valid = F.col("status") == INSERTED
    validated = validate_staff(load.pending, draft.store.read("user_account"))
    validated = people.with_next_ids(
        allocate_ids(validated, "number", POSITION_COLUMNS, scratch, where=is_valid),
        "number",
        draft.store,
        person="person_id",
        person_name="person_name_id",
        provider="provider_id",
        user_account="account_id",
    ).withColumns(
        {"uuid": people.derive_uuid("person_id"), **people.audit_columns(today)}
    )
    records = build_staff_records(validated.filter(is_valid), credentials)
    load.write(validated, records)
    return records["user_account"]


def seed_database(
    store: Store,
    uploads: DataFrame,
    today: date,
    entities: Mapping[str, Sequence[str]],
    credentials: Credentials | None = None,
) -> DataFrame:
    """Append the uploaded staff and the given ``entities``, and return the outcome of each line.

    ``entities`` maps entity types to names, e.g. ``{"role": ["Nurse"], "visit_type": ["OPD"]}``.
    Without ``credentials``, the new accounts cannot log in.
    """
    with Scratch(store.spark) as scratch, store.draft() as draft:
        add_staff(draft, uploads, today, credentials, scratch)
        tables = {
            "master_data": build_missing_entities(store.read("master_data"), entities)
        }
        draft.write(tables, append=tables)
    return JOURNAL.load_outcomes(store)
