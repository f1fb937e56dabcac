"""CSV import and export for SQL databases, and line-by-line readers for uploaded files."""

import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote as percent_encoded
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardveil.errors import MissingInputError, require_settings
from wardveil.functions.csv_fields import quote, split_record, unquote
from wardveil.functions.lists import array_literal
from wardveil.operators.joins import lookup_join
from wardveil.session import run_concurrently
from wardveil.sources.locations import Location
from wardveil.sources.scratch import Scratch

NULL_MARKER = "\\N"

# Non-data files left by writers and file systems: markers, checksums and uncommitted output.
_METADATA_PATH_PATTERN = re.compile(
    r"(^|/)(_SUCCESS|_temporary|_spark_metadata|_(started|committed)_\d+|\.DS_Store|\.[^/]+\.crc)"
    r"(/|$)"
)
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)(\.|_[^/=]*(/|$))")

_COPY_BUFFER_BYTES = 1 << 23


def _require_path_exists(spark: SparkSession, path: str) -> None:
    require_settings(path=path)
    if not Location(spark, path).exists():
        raise MissingInputError(f"{path} does not exist")


def export_csv(df: DataFrame, output_dir: str) -> None:
    """Write headerless UTF-8 CSV files to a new directory for bulk loading into a database.

    Every value is quoted, and nulls are written as an unquoted ``NULL_MARKER``. Lines are built
    with a column expression because Spark's CSV writer would also quote the marker, which the
    database would then load as text.
    """
    quoted = (quote(df[name].cast("string")) for name in df.columns)
    fields = (F.coalesce(value, F.lit(NULL_MARKER)) for value in quoted)
    df.select(F.concat_ws(",", *fields)).write.text(output_dir, lineSep="\n")


def load_typed_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read files in the ``export_csv`` format, failing on records that don't match the schema.

    Strings equal to the null marker are read as null. Values may contain line breaks, so files are
    not splittable: prefer many moderately sized files, like those ``export_csv`` produces.
    """
    _require_path_exists(spark, path)
    return spark.read.csv(
        path,
        schema=schema,
        escape='"',
        nullValue=NULL_MARKER,
        multiLine=True,
        lineSep="\n",
        mode="FAILFAST",
        unescapedQuoteHandling="RAISE_ERROR",
    )


def _relative_path(base_dir: Location) -> Column:
    """Return the path in the ``file`` column relative to ``base_dir``."""
    path_parts = F.split(
        F.regexp_replace("file", "^[^/]*(//[^/]*)?", ""), "/", base_dir.depth() + 2
    )
    # Paths in file metadata are percent-encoded, but plus signs are literal.
    return F.url_decode(
        F.replace(F.element_at(path_parts, -1), F.lit("+"), F.lit("%2B"))
    )


def _read_with_line_numbers(
    source: Location, file_name: Column, scratch: Scratch
) -> DataFrame:
    lines = scratch.keep(
        source.spark.read.text(source.path, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    blocks = lines.groupBy("file", "block").agg(
        F.count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file").orderBy("block"))
    offset = (last_line_no - F.col("last_serial")).alias("offset")
    offsets = blocks.select("file", "block", file_name.alias("file_name"), offset)
    return lookup_join(lines, offsets, ["file", "block"], "serial", "inner").select(
        "file_name", (F.col("serial") + F.col("offset")).alias("line_no"), "line_text"
    )


def _copy_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy each ``source`` to its ``target`` and yield the rows whose copy failed."""

    def try_copy_file(source_uri: str, target_uri: str) -> bool:
        try:
            source_fs, source_path = fs.FileSystem.from_uri(
                percent_encoded(source_uri, "/:@")
            )
            target_fs, target_path = fs.FileSystem.from_uri(
                percent_encoded(target_uri, "/:@")
            )
            target_dir = target_path.rpartition("/")[0]
            target_fs.create_dir(target_dir)
            # Spark ignores dot-prefixed files, so partial output from a failed copy is never read.
            temp_path = f"{target_dir}/.{uuid4().hex}"
            with source_fs.open_input_stream(source_path, None) as input_stream:
                with target_fs.open_output_stream(temp_path, None) as output_stream:
                    while chunk := input_stream.read(_COPY_BUFFER_BYTES):
                        output_stream.write(chunk)
            target_fs.move(temp_path, target_path)
        except (OSError, pa.ArrowException):
            return False
        return True

    for batch in batches:
        failed = [
            not try_copy_file(row["source"], row["target"]) for row in batch.to_pylist()
        ]
        yield batch.filter(pa.array(failed, pa.bool_()))


def _copy_files_distributed(
    spark: SparkSession, uri_pairs: Sequence[tuple[str, str]]
) -> None:
    """Copy each source URI to its target URI on the executors.

    Executors access files through Arrow. Failed copies, such as those that need the session's
    Hadoop configuration or credentials, are retried on the driver, which raises an error if a file
    is unreadable.
    """
    files = spark.createDataFrame(uri_pairs, "source string, target string")
    failed_copies = files.mapInArrow(_copy_file_batches, files.schema).collect()
    run_concurrently(
        spark,
        failed_copies,
        lambda row: Location(spark, row.source).copy_to(Location(spark, row.target)),
    )


def read_numbered_lines(spark: SparkSession, path: str, scratch: Scratch) -> DataFrame:
    """Read a file or directory as rows of ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files are split across tasks, so line order is only known within each block. A running
    sum of the line counts of each file's blocks provides the line number offsets.

    Files in subdirectories are named by relative path. Only metadata files such as markers and
    checksums are skipped. Spark cannot read names that start with a dot or an underscore, so those
    files are first copied to a staging directory.
    """
    _require_path_exists(spark, path)
    source = base_dir = Location(spark, path)
    if source.is_file():
        parent, _, name = source.uri().rpartition("/")
        base_dir, file_names = Location(spark, f"{parent}/"), [name]
    else:
        file_names = source.files()
    hidden_files = [name for name in file_names if _HIDDEN_PATH_PATTERN.search(name)]
    hidden_files = [
        name for name in hidden_files if not _METADATA_PATH_PATTERN.search(name)
    ]
    lines = _read_with_line_numbers(source, _relative_path(base_dir), scratch)
    if not hidden_files:
        return lines

    staging_dir = Location(spark, scratch.path("uploads"))
    base_uri, staging_uri = (
        location.uri().rstrip("/") for location in (base_dir, staging_dir)
    )
    staged_names = (
        f"{index}-{name.rpartition('/')[2]}" for index, name in enumerate(hidden_files)
    )
    _copy_files_distributed(
        spark,
        [
            (f"{base_uri}/{name}", f"{staging_uri}/{staged}")
            for name, staged in zip(hidden_files, staged_names)
        ],
    )
    file_index = F.substring_index(_relative_path(staging_dir), "-", 1).cast("int")
    original_name = F.get(array_literal(hidden_files, "string"), file_index)
    return lines.union(_read_with_line_numbers(staging_dir, original_name, scratch))


def read_numbered_csv(spark: SparkSession, path: str, scratch: Scratch) -> DataFrame:
    """Read CSV records as ``file_name``, ``row_no`` (from 2) and ``fields``, skipping headers.

    Each line is one record, so malformed quoting produces null ``fields`` for that line only.
    """
    lines = read_numbered_lines(spark, path, scratch).filter(F.col("line_no") > 1)
    fields = F.transform(split_record("line_text"), unquote)
    return lines.select(
        "file_name", F.col("line_no").alias("row_no"), fields.alias("fields")
    )


def summarize_record_structure(records: DataFrame) -> DataFrame:
    """Return each record's field count and first and last fields to help detect shifted columns."""
    return records.select(
        "file_name",
        "row_no",
        F.array_size("fields").alias("field_count"),
        F.element_at("fields", 1).alias("first_field"),
        F.element_at("fields", -1).alias("last_field"),
    )
