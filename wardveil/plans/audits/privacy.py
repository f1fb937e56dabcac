"""Privacy audits: PII profiling, leak detection and re-identification risk."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardveil import catalog
from wardveil.functions.lists import find_first
from wardveil.functions.measures import distinct_sketch, safe_divide
from wardveil.functions.text import empty_to_null, folded
from wardveil.operators import union_all
from wardveil.operators.joins import shuffle_join
from wardveil.plans.masking.erp import redact_events
from wardveil.plans.masking.free_text import card_mentions
from wardveil.sources.scratch import Scratch

# Columns containing personally identifiable information (PII).
PERSONAL_COLUMNS = {
    "person_name": ("given_name", "middle_name", "family_name"),
    "patient_identifier": ("identifier",),
    "lab_person": ("first_name", "last_name", "uuid"),
    "res_partner": (
        "partner_ref",
        "partner_name",
        "local_name",
        "city",
        "zip",
        "email",
        "phone",
    ),
}

# Columns that should retain few or no original values after masking. A dotted path selects a
# field from an array of structs or, for ``TYPED_LISTS`` columns, the values of one entry type.
SENSITIVE_COLUMNS = {
    "person": """
        birthdate death_date addresses.address1 addresses.address2 addresses.latitude
        addresses.longitude attributes.primaryRelative attributes.primaryContact
        attributes.secondaryContact attributes.givenNameLocal attributes.middleNameLocal
        attributes.familyNameLocal""".split(),
    "person_name": ["given_name", "middle_name", "family_name"],
    "patient_identifier": ["identifier"],
    "lab_person": """
        first_name middle_name last_name birth_date death_date identities.ST
        identities.primaryRelative identities.identity_data address_lines.level1
        address_lines.level2""".split(),
    "res_partner": """
        partner_ref partner_name local_name birthdate city zip email website phone image
        image_medium image_small addresses.address1 addresses.address2
        addresses.address3""".split(),
    "user_account": """
        login_name first_name last_name password_hash password_plain salt secret_question
        secret_answer""".split(),
}

# The (type field, value field) names for each array of typed entries.
TYPED_LISTS = {
    "attributes": ("type_name", "attr_value"),
    "identities": ("identity_type", "identity_data"),
    "address_lines": ("level_name", "line_value"),
}

# k-anonymity threshold: patients are at risk if fewer than this many share their quasi-identifiers.
SAFE_GROUP_SIZE = 5


def find_identifier_leaks(
    patient_identifier: DataFrame,
    encounter: DataFrame,
    event_records: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Return notes and events that still contain a real card number after standard masking."""
    masked_events_df = redact_events(event_records, token="")
    return (
        card_mentions(patient_identifier, encounter, masked_events_df, scratch)
        .groupBy("kind", "record_id")
        .agg(F.count("*").alias("hits"), F.count_distinct("token").alias("identifiers"))
    )


def reidentification_risk(
    person: DataFrame, min_group_size: int = SAFE_GROUP_SIZE
) -> DataFrame:
    """Count patients by gender, birth year and district, and flag groups that are too small."""
    preferred_address = find_first("addresses", lambda address: address.preferred == 1)
    district = empty_to_null(folded(preferred_address.district))
    patient_count = F.count("*")
    return (
        person.filter("is_patient")
        .select(
            "gender",
            F.year("birthdate").alias("birth_year"),
            district.alias("district"),
        )
        .groupBy("gender", "birth_year", "district")
        .agg(
            patient_count.alias("patients"),
            safe_divide(F.lit(1), patient_count).alias("risk"),
            (patient_count < min_group_size).alias("at_risk"),
        )
    )


def profile_columns(
    tables: Mapping[str, DataFrame],
    columns: Mapping[str, Sequence[str]] = PERSONAL_COLUMNS,
) -> DataFrame:
    """Profile each string column's completeness, length and cardinality in one scan per table."""

    def build_profile(table: str, column: str) -> Column:
        value = empty_to_null(folded(column))
        return F.struct(
            F.lit(f"{table}.{column}").alias("profiled"),
            F.count("*").alias("row_count"),
            F.count_if(F.trim(column) != "").alias("filled_count"),
            F.max(F.length(column)).alias("max_length"),
            F.hll_sketch_estimate(distinct_sketch(value)).alias("approx_distinct"),
        )

    return union_all(
        tables[table]
        .agg(F.array(*(build_profile(table, name) for name in names)).alias("profiles"))
        .select(F.inline("profiles"))
        for table, names in columns.items()
    )


def _value_hashes(path: str) -> Column:
    """Return an array of hashes of the non-blank values at a ``SENSITIVE_COLUMNS`` path."""
    column, _, field = path.partition(".")
    values = F.col(column)[field] if field else F.array(column)
    if column in TYPED_LISTS and field not in TYPED_LISTS[column]:
        type_field, value_field = TYPED_LISTS[column]
        values = F.filter(column, lambda x: folded(x[type_field]) == field.lower())[
            value_field
        ]
    non_blank = F.filter(values, lambda value: F.trim(value.cast("string")) != "")
    return F.transform(non_blank, lambda value: F.xxhash64(value))


def count_unmasked_values(
    source_tables: Mapping[str, DataFrame],
    masked_tables: Mapping[str, DataFrame],
    columns: Mapping[str, Sequence[str]] = SENSITIVE_COLUMNS,
) -> DataFrame:
    """Count, per column, the populated source rows and those that retain an original value.

    Only hashes are joined, so images are never shuffled. The hash arrays are far larger than Spark
    estimates, so they are never broadcast. Identifiers are reissued during masking, so they are
    joined on patient ID.
    """

    def count_unchanged(table: str, paths: Sequence[str]) -> DataFrame:
        join_key = (
            "patient_id" if table == "patient_identifier" else catalog.ROW_IDS[table]
        )
        hashes = F.array(*map(_value_hashes, paths))
        id_columns = dict.fromkeys([join_key, catalog.ROW_IDS[table]])
        source_df = source_tables[table].select(*id_columns, hashes.alias("real"))
        masked_df = masked_tables[table].select(join_key, hashes.alias("masked"))
        counts = (
            F.struct(
                F.lit(f"{table}.{path}").alias("checked"),
                F.expr(f"count_if(size(real[{i}]) > 0) as filled_rows"),
                F.expr(
                    f"count_if(arrays_overlap(real[{i}], masked[{i}])) as unchanged_rows"
                ),
            )
            for i, path in enumerate(paths)
        )
        joined_df = shuffle_join(source_df, masked_df, join_key, catalog.ROW_IDS[table])
        return joined_df.agg(F.array(*counts).alias("columns")).select(
            F.inline("columns")
        )

    return union_all(count_unchanged(table, paths) for table, paths in columns.items())
