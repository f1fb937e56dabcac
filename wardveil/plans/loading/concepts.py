"""Add an attribute to uploaded concepts. The default attribute marks them as ERP products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardveil import catalog
from wardveil.errors import require_settings
from wardveil.functions.conditions import first_label
from wardveil.operators.joins import flag_first, lookup_join
from wardveil.operators.numbering import allocate_ids, get_max_id
from wardveil.plans.loading.journal import Journal
from wardveil.plans.loading.uploads import POSITION_COLUMNS
from wardveil.sources.scratch import Scratch
from wardveil.sources.store import Store

SALEABLE = "saleable"


def validate_concepts(
    lines: DataFrame, master_data: DataFrame, name: str, value: str
) -> DataFrame:
    """Add ``concept_uuid``, ``status`` and the resulting attribute ``value`` to each line.

    Only the first field is parsed, so unescaped quotes or commas in the label are tolerated.
    """
    is_attribute = (F.col("entity") == "concept_attribute") & (
        F.col("entry_name") == name
    )
    concept_lookup = (
        master_data.groupBy(F.lower("uuid").alias("concept_uuid"))
        .agg(
            F.bool_or(F.col("entity") == "concept").alias("is_concept"),
            F.bool_or(is_attribute).alias("has_attribute"),
            F.min_by("entry_value", F.when(is_attribute, F.col("row_id"))).alias(
                "value"
            ),
        )
        .filter("is_concept")
    )
    first_field = F.btrim(F.substring_index("line_text", ",", 1), F.lit(' "'))
    lines = lines.withColumn("concept_uuid", F.lower(first_field))
    flagged = flag_first(lines, "concept_uuid", POSITION_COLUMNS, "is_first")
    status_conditions = {
        "blank_key": F.col("concept_uuid") == "",
        "unknown_key": F.col("is_concept").isNull(),
        "exists": F.col("has_attribute"),
        "repeated": ~F.col("is_first"),
    }
    final_value = F.when(F.col("has_attribute"), F.col("value")).otherwise(value)
    resolved = lookup_join(
        flagged, concept_lookup, "concept_uuid", POSITION_COLUMNS, hot_in=lines
    )
    return resolved.withColumns(
        {"status": first_label(status_conditions, "added"), "value": final_value}
    )


def insert_missing_attribute(
    store: Store, uploads: DataFrame, name: str = SALEABLE, value: str = "true"
) -> DataFrame:
    """Add the attribute to each uploaded concept that lacks it, and return the outcome of each line.

    Existing attributes are never overwritten, even if they have been disabled.
    """
    require_settings(name=name, value=value)
    journal = Journal(
        "concept",
        ("value",),
        ("concept_uuid",),
        ("added", "exists", "repeated"),
        f"concept_{name}",
    )
    master_data = store.read("master_data")
    is_added = F.col("status") == "added"
    with Scratch(store.spark) as scratch, store.draft() as draft:
        load = journal.begin(draft, uploads, scratch)
        validated = validate_concepts(load.pending, master_data, name, value)
        max_id = get_max_id(catalog.entries(master_data, "concept_attribute"), "row_id")
        validated = allocate_ids(
            validated, "row_id", POSITION_COLUMNS, scratch, max_id, is_added
        )
        new_attributes = validated.filter(is_added).select(
            F.lit("concept_attribute").alias("entity"),
            "row_id",
            F.lit("clinical").alias("db_name"),
            F.lit(name).alias("entry_name"),
            F.col("value").alias("entry_value"),
            F.col("concept_uuid").alias("uuid"),
        )
        load.write(validated, append={"master_data": new_attributes})
    return journal.load_outcomes(store)
