"""Read uploaded files as one row per line, parse their fields and validate their structure."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardveil.functions.conditions import first_label, first_match, holds
from wardveil.functions.csv_fields import split_record, unquote
from wardveil.functions.measures import total
from wardveil.sources.csv_files import read_numbered_lines
from wardveil.sources.scratch import Scratch

AGE_BOUNDS = ("min_age", "max_age")
VALUE_BOUNDS = ("low_normal", "high_normal", "low_valid", "high_valid")

# Field names for each file kind. Fields are mapped by position; the header line is ignored.
LAYOUTS = {
    "patient": (
        "identifier",
        "given_name",
        "middle_name",
        "family_name",
        "gender",
        "age",
        "district",
        "province",
    ),
    "encounter": ("identifier", "time", "encounter_type", "location_name"),
    "range": ("concept_uuid", "gender", *AGE_BOUNDS, *VALUE_BOUNDS),
    "concept": ("concept_uuid", "label"),
    "staff": ("login_name", "given_name", "family_name", "gender"),
    "link": ("link_kind", "left_name", "right_name"),
}

# These columns uniquely identify a line and define the processing order.
POSITION_COLUMNS = ("file_name", "line_no")


def read_uploads(
    spark: SparkSession, path: str, kind: str, scratch: Scratch
) -> DataFrame:
    """Read a file or directory as numbered lines tagged with ``file_kind``, ready for loading."""
    return read_numbered_lines(spark, path, scratch).withColumn(
        "file_kind", F.lit(kind)
    )


def data_lines(uploads: DataFrame, kind: str) -> DataFrame:
    """Return the lines for the given file kind, excluding headers."""
    is_data_line = (F.col("file_kind") == kind) & (F.col("line_no") > 1)
    return uploads.filter(is_data_line).select(*POSITION_COLUMNS, "line_text")


def parse_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Parse each line into one trimmed string column per field, and add a ``malformed`` flag.

    Missing trailing fields become empty strings. A line is malformed if its quoting is invalid or
    it has more fields than its layout.
    """
    layout = LAYOUTS[kind]
    fields = {
        name: F.coalesce(F.trim(unquote(F.get("_fields", index))), F.lit(""))
        for index, name in enumerate(layout)
    }
    is_malformed = ~holds(F.array_size("_fields") <= len(layout))
    tokenized = lines.withColumn("_fields", split_record("line_text"))
    return tokenized.withColumns({**fields, "malformed": is_malformed}).drop("_fields")


def _classify_line() -> Column:
    field_count = F.col("_fields")
    expected_count = first_match(
        [(F.col("file_kind") == k, len(names)) for k, names in LAYOUTS.items()]
    )
    category_conditions = {
        "header": F.col("line_no") <= 1,
        "blank": F.trim("line_text") == "",
        "broken": field_count.isNull(),
        "short": field_count < expected_count,
        "wide": field_count > expected_count,
    }
    return first_label(category_conditions, "good")


def validate_files(uploads: DataFrame) -> DataFrame:
    """Count each file's lines by structural category, along with duplicates of earlier lines."""
    file_key = ("file_name", "file_kind")
    category = F.col("shape")
    line_counts = (
        uploads.withColumn("_fields", F.array_size(split_record("line_text")))
        .groupBy(*file_key, "line_text", _classify_line().alias("shape"))
        .agg(F.count("*").alias("copies"))
    )
    categories = ("blank", "broken", "short", "wide", "good")
    return line_counts.groupBy(*file_key).agg(
        total("copies", category != "header").alias("data_lines"),
        *(
            total("copies", category == name).alias(f"{name}_lines")
            for name in categories
        ),
        total(F.col("copies") - 1, category != "header").alias("repeated_lines"),
    )
