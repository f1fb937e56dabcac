"""Load lab result limits: the normal and valid ranges of each test by gender and age."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardveil import catalog
from wardveil.functions.conditions import any_of, first_label
from wardveil.functions.csv_fields import parse_strict_number
from wardveil.functions.text import initial
from wardveil.operators.joins import lookup_join
from wardveil.operators.numbering import allocate_ids, get_max_id
from wardveil.plans.loading.journal import INSERTED, Journal
from wardveil.plans.loading.uploads import (
    AGE_BOUNDS,
    POSITION_COLUMNS,
    VALUE_BOUNDS,
    data_lines,
    parse_lines,
)
from wardveil.sources.scratch import Scratch
from wardveil.sources.store import Store

LIMITS_TABLE = "result_limits"

# Audit tables for the last merge: the action taken on each range, and the rejected lines.
LAST_MERGE = "range_last_merge"
MERGE_QUARANTINE = "range_merge_quarantine"

# The lab's result type ID for numeric results.
NUMERIC_RESULT_TYPE = 4

BOUNDS = (*AGE_BOUNDS, *VALUE_BOUNDS)
RANGE_KEY = ("test_id", "gender", *AGE_BOUNDS)
LIMIT_COLUMNS = ("limit_id", "test_id", "result_type_id", "gender", *BOUNDS)

JOURNAL = Journal("range", LIMIT_COLUMNS, keys=("concept_uuid",))

Defaults = Mapping[str, float] | None


def result_limits(store: Store) -> DataFrame:
    """Read the current result limits, falling back to ``master_data`` until a load creates the table."""
    if LIMITS_TABLE in store:
        return store.read(LIMITS_TABLE)
    return catalog.entries(store.read("master_data"), "result_limit").select(
        F.col("row_id").alias("limit_id"),
        F.col("ref_id").alias("test_id"),
        F.lit(NUMERIC_RESULT_TYPE).alias("result_type_id"),
        *(f"limits.{name}" for name in ("gender", *BOUNDS)),
    )


def get_test_ids_by_concept(master_data: DataFrame) -> DataFrame:
    """Return the lowest ``test_id`` for each ``concept_uuid``."""
    references = catalog.entries(master_data, "external_reference")
    return references.groupBy(F.col("uuid").alias("concept_uuid")).agg(
        F.min("ref_id").alias("test_id")
    )


def resolve_external_ids(lines: DataFrame, master_data: DataFrame) -> DataFrame:
    """Add each line's ``test_id``, which is null if its concept is not mapped to a lab test."""
    return lookup_join(
        lines, get_test_ids_by_concept(master_data), "concept_uuid", POSITION_COLUMNS
    )


def normalize_ranges(lines: DataFrame, defaults: Defaults = None) -> DataFrame:
    """Normalize gender, parse the numeric bounds, and set ``bad_value`` if a bound fails to parse.

    Empty bounds are filled from ``defaults``. Without a default, ``min_age`` is 0 and other bounds
    are null (unbounded).
    """
    defaults = {"min_age": 0.0, **(defaults or {})}
    bounds = {
        name: F.when(F.col(name) != "", parse_strict_number(name)).otherwise(
            defaults.get(name)
        )
        for name in BOUNDS
    }
    has_parse_error = any_of(
        (F.col(name) != "") & parse_strict_number(name).isNull() for name in BOUNDS
    )
    return lines.withColumns(
        {"gender": initial("gender"), **bounds, "bad_value": has_parse_error}
    )


def validate_ranges(
    lines: DataFrame, master_data: DataFrame, defaults: Defaults = None
) -> DataFrame:
    """Parse and validate range lines, adding the normalized values and a ``status``."""
    resolved = resolve_external_ids(parse_lines(lines, "range"), master_data)
    error_conditions = {
        "malformed": F.col("malformed"),
        "blank_key": F.col("concept_uuid") == "",
        "unknown_key": F.col("test_id").isNull(),
        "bad_value": F.col("bad_value"),
    }
    return normalize_ranges(resolved, defaults).withColumns(
        {
            "status": first_label(error_conditions, INSERTED),
            "result_type_id": F.lit(NUMERIC_RESULT_TYPE),
        }
    )


def import_ranges(
    store: Store, uploads: DataFrame, defaults: Defaults = None
) -> DataFrame:
    """Append valid range lines to the result limits, and return the outcome of each line."""
    existing = result_limits(store)
    is_valid = F.col("status") == INSERTED
    with Scratch(store.spark) as scratch, store.draft() as draft:
        load = JOURNAL.begin(draft, uploads, scratch)
        validated = validate_ranges(load.pending, store.read("master_data"), defaults)
        max_id = get_max_id(existing, "limit_id")
        validated = allocate_ids(
            validated, "limit_id", POSITION_COLUMNS, scratch, max_id, is_valid
        )
        new_rows = validated.filter(is_valid).select(*LIMIT_COLUMNS)
        if LIMITS_TABLE not in store:
            new_rows = existing.unionByName(new_rows)
        load.write(validated, append={LIMITS_TABLE: new_rows})
    return JOURNAL.load_outcomes(store)


def merge_ranges(existing: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Return the latest bounds for each test, gender and age range, with the merge ``action``.

    Uploaded lines take precedence over existing rows. New ranges have a null ``limit_id``.
    """
    versions = existing.unionByName(uploaded, allowMissingColumns=True)
    latest = F.max_by(
        F.struct("result_type_id", *VALUE_BOUNDS),
        F.struct(*POSITION_COLUMNS, "limit_id"),
    )
    action_conditions = {
        "inserted": F.count("limit_id") == 0,
        "kept": F.count("line_no") == 0,
    }
    merged = versions.groupBy(*RANGE_KEY).agg(
        F.max("limit_id").alias("limit_id"),
        latest.alias("latest"),
        first_label(action_conditions, "updated").alias("action"),
    )
    return merged.select("limit_id", *RANGE_KEY, "latest.*", "action")


def upsert_ranges(
    store: Store, uploads: DataFrame, defaults: Defaults = None
) -> DataFrame:
    """Upsert range lines into the result limits, replacing the bounds of ranges with the same key.

    Returns all ranges with their merge action. Rerunning with the same files changes no ranges.
    """
    existing = result_limits(store)
    validated = validate_ranges(
        data_lines(uploads, "range"), store.read("master_data"), defaults
    )
    is_valid = F.col("status") == INSERTED
    with Scratch(store.spark) as scratch, store.draft() as draft:
        validated = scratch.keep(validated)
        merged = merge_ranges(existing, validated.filter(is_valid))
        max_id = get_max_id(existing, "limit_id")
        is_new = F.col("limit_id").isNull()
        merged = allocate_ids(merged, "new_id", RANGE_KEY, scratch, max_id, is_new)
        merged = merged.withColumn("limit_id", F.coalesce("limit_id", "new_id"))
        tables = {
            LIMITS_TABLE: merged.select(*LIMIT_COLUMNS),
            LAST_MERGE: merged.select(*RANGE_KEY, *VALUE_BOUNDS, "action"),
            MERGE_QUARANTINE: validated.filter(~is_valid).select(
                *POSITION_COLUMNS, "status", "line_text"
            ),
        }
        return draft.write(tables)[LAST_MERGE]
