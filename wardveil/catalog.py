"""Metadata for the exported tables: schemas, keys and owning databases.

Batch jobs read schemas from the files, so columns that are not listed here pass through. The
declared schemas are for sources that need an explicit schema: streams and SQL databases.

Tables listed here use unqualified names. Any other table is stored as ``<database>.<table>``,
which gives every database, regardless of its name, its own table namespace.
"""

import re
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardveil.functions.conditions import first_label
from wardveil.operators.checks import ForeignKey

DATABASES = ("clinical", "lab", "erp")

TABLES_BY_DATABASE = {
    "clinical": ("person", "person_name", "patient_identifier", "encounter"),
    "lab": ("lab_person",),
    "erp": ("res_partner", "erp_document", "erp_line"),
}

# Tables that contain rows from all three databases.
SHARED_TABLES = ("user_account", "event_records", "master_data")

# Tables that exist only after a load has populated them, or only in some exports.
OPTIONAL_TABLES = {
    "clinical": ("provider", "user_role", "location_tag", "role_privilege"),
    "lab": ("result_limits",),
    "erp": ("erp_sale_header", "erp_transfer_line"),
}

# Name patterns of the journal tables that record each database's load results.
_JOURNAL_TABLE_PATTERNS = {
    "clinical": r"(patient|encounter|staff|link|concept_.+)_(accepted|quarantine)",
    "lab": r"range_(accepted|quarantine|last_merge|merge_quarantine)",
}

ROW_IDS = {
    "person": "person_id",
    "person_name": "person_name_id",
    "patient_identifier": "patient_identifier_id",
    "encounter": "encounter_id",
    "lab_person": "lab_person_id",
    "res_partner": "partner_id",
    "erp_document": "doc_id",
    "erp_line": "line_id",
    "user_account": "account_id",
    "event_records": "event_id",
    "master_data": "row_id",
}

ALL_TABLES = tuple(ROW_IDS)

# IDs of the built-in rows that the applications create on installation.
SYSTEM_PERSON_ID = 1
SYSTEM_ACCOUNT_ID = 1
DEFAULT_LOCATION_ID = 1
COMPANY_PARTNER_ID = 1

NAME_COLUMNS = ("given_name", "middle_name", "family_name")

# Identifier type assigned to new patient identifiers.
PRIMARY_IDENTIFIER_TYPE = "Primary Id"

# Lab identity type that holds the patient's card number.
LAB_CARD_TYPE = "ST"

FOREIGN_KEYS = (
    ForeignKey("person_name", "person_id", "person", "person_id"),
    ForeignKey("patient_identifier", "patient_id", "person", "person_id"),
    ForeignKey("encounter", "patient_id", "person", "person_id"),
    ForeignKey("user_account", "person_id", "person", "person_id"),
    ForeignKey("lab_person", "uuid", "person", "uuid"),
    ForeignKey("user_account", "partner_id", "res_partner", "partner_id"),
    ForeignKey("erp_document", "partner_id", "res_partner", "partner_id"),
    ForeignKey("erp_line", "partner_id", "res_partner", "partner_id"),
    ForeignKey("erp_line", "doc_id", "erp_document", "doc_id"),
    ForeignKey("erp_line", "user_id", "user_account", "account_id"),
)

SCHEMAS = {
    "person": """
        person_id bigint, uuid string, gender string, birthdate date, birthdate_estimated int,
        death_date timestamp_ntz, is_patient boolean, is_provider boolean, voided int,
        date_created timestamp_ntz, date_changed timestamp_ntz,
        addresses array<struct<
            address1: string, address2: string, district: string, province: string,
            latitude: string, longitude: string, preferred: int, voided: int,
            date_created: timestamp_ntz, date_voided: timestamp_ntz>>,
        attributes array<struct<type_name: string, attr_value: string>>""",
    "person_name": """
        person_name_id bigint, person_id bigint, given_name string, middle_name string,
        family_name string, preferred int, voided int""",
    "patient_identifier": """
        patient_identifier_id bigint, patient_id bigint, identifier string,
        identifier_type bigint, location_id bigint, preferred int, creator bigint,
        date_created timestamp_ntz, voided int, uuid string""",
    "encounter": """
        encounter_id bigint, patient_id bigint, encounter_type string, location_id bigint,
        encounter_datetime timestamp_ntz, date_created timestamp_ntz, date_voided timestamp_ntz,
        visit_id bigint,
        visit struct<
            date_started: timestamp_ntz, date_stopped: timestamp_ntz,
            date_created: timestamp_ntz, date_voided: timestamp_ntz>,
        obs array<struct<
            concept_uuid: string, obs_datetime: timestamp_ntz, value_numeric: double,
            value_text: string, value_datetime: timestamp_ntz, date_created: timestamp_ntz,
            date_voided: timestamp_ntz>>""",
    "lab_person": """
        lab_person_id bigint, first_name string, middle_name string, last_name string,
        is_provider boolean, lab_patient_id bigint, uuid string, gender string,
        birth_date date, death_date date,
        identities array<struct<identity_type: string, identity_data: string>>,
        address_lines array<struct<level_name: string, line_value: string>>""",
    "res_partner": """
        partner_id bigint, partner_ref string, partner_name string, local_name string,
        birthdate date, is_supplier boolean, country_id bigint, city string, zip string,
        email string, website string, phone string, image binary, image_medium binary,
        image_small binary,
        addresses array<struct<address1: string, address2: string, address3: string>>""",
    "erp_document": """
        doc_id bigint, doc_type string, doc_name string, doc_state string,
        doc_date timestamp_ntz, create_date timestamp_ntz, partner_id bigint, user_id bigint,
        amount_untaxed decimal(14,2), amount_total decimal(14,2), invoice_status string,
        date_approve timestamp_ntz, move_type string, payment_state string, picking_type string,
        scheduled_date timestamp_ntz, date_deadline timestamp_ntz, has_deadline_issue boolean""",
    "erp_line": """
        line_id bigint, fact string, doc_id bigint, doc_state string, line_date timestamp_ntz,
        partner_id bigint, country_id bigint, user_id bigint, product_id bigint, categ_id bigint,
        quantity decimal(14,2), amount decimal(14,2), team_id bigint, source_id bigint,
        medium_id bigint, days_to_confirm decimal(14,2), days_to_receive decimal(14,2),
        move_type string, payment_state string, ledger_account_id bigint, debit decimal(14,2),
        credit decimal(14,2), location_id bigint, lot_id bigint,
        reserved_quantity decimal(14,2)""",
    "erp_sale_header": "doc_id bigint, team_id bigint, source_id bigint, medium_id bigint",
    "user_account": """
        account_id bigint, account_kind string, login_name string, person_id bigint,
        partner_id bigint, first_name string, last_name string, password_hash string,
        password_plain string, salt string, secret_question string, secret_answer string""",
    "event_records": """
        event_id bigint, db_name string, category string, event_time timestamp_ntz,
        payload string""",
    "master_data": """
        entity string, row_id bigint, db_name string, entry_name string, entry_value string,
        uuid string, ref_id bigint,
        limits struct<
            gender: string, min_age: double, max_age: double, low_normal: double,
            high_normal: double, low_valid: double, high_valid: double>""",
    "upload_line": "file_name string, line_no bigint, file_kind string, line_text string",
}


def get_tables(databases: Iterable[str]) -> tuple[str, ...]:
    """Return the table names for the given databases, including shared tables."""
    return (
        *(table for database in databases for table in TABLES_BY_DATABASE[database]),
        *SHARED_TABLES,
    )


def get_optional_tables(databases: Iterable[str]) -> tuple[str, ...]:
    """Return the optional table names for the given databases."""
    return tuple(table for database in databases for table in OPTIONAL_TABLES[database])


def qualify_table_name(database: str, table: str) -> str:
    """Return the database-qualified name under which a table is stored."""
    return f"{database}.{table}"


def split_table_name(name: str) -> tuple[str | None, str]:
    """Split a name into ``(database, table)``; the database is ``None`` if unqualified."""
    database, dot, table = name.partition(".")
    return (database, table) if dot else (None, name)


def filter_listed_tables(
    names: Iterable[str], database: str, listed_tables: Collection[str]
) -> list[str]:
    """Return the names matching ``listed_tables``, except those qualified by another database."""
    allowed_names = {
        *listed_tables,
        *(qualify_table_name(database, table) for table in listed_tables),
    }
    return [
        name
        for name in names
        if name in allowed_names and split_table_name(name)[0] in (None, database)
    ]


def belongs_to_database(database: str, table: str) -> bool:
    """Return whether a table holds any of a database's state, including its load journals."""
    if database in DATABASES and table in (
        *get_tables([database]),
        *OPTIONAL_TABLES[database],
    ):
        return True
    is_journal = (
        database in _JOURNAL_TABLE_PATTERNS
        and re.fullmatch(_JOURNAL_TABLE_PATTERNS[database], table) is not None
    )
    return is_journal or split_table_name(table)[0] == database


def primary_key(table: str) -> tuple[str, ...]:
    """Return the primary key columns. ``master_data`` row IDs are unique only within an entity."""
    return ("entity", "row_id") if table == "master_data" else (ROW_IDS[table],)


def owning_database(shared_table: str) -> Column:
    """Return the database that owns each row of a shared table, defaulting to clinical."""
    if shared_table == "user_account":
        kind = F.col("account_kind")
        ownership_rules = {
            "lab": kind.isin("lab_login", "lab_staff"),
            "erp": kind == "erp_user",
        }
    else:
        ownership_rules = {
            database: F.col("db_name") == database for database in ("lab", "erp")
        }
    return first_label(ownership_rules, "clinical")


def entries(master_data: DataFrame, entity: str) -> DataFrame:
    """Filter ``master_data`` to the rows of one entity."""
    return master_data.filter(F.col("entity") == entity)


def filter_accounts(user_account: DataFrame, *kinds: str) -> DataFrame:
    """Filter ``user_account`` to the given account kinds."""
    return user_account.filter(F.col("account_kind").isin(*kinds))


def primary_identifier_type(master_data: DataFrame) -> Column:
    """Return the primary identifier type's ID as a scalar subquery; null if there is none."""
    identifier_types = entries(master_data, "identifier_type")
    primary_types = identifier_types.filter(
        F.lower("entry_name") == PRIMARY_IDENTIFIER_TYPE.lower()
    )
    return primary_types.agg(F.min("row_id")).scalar()
