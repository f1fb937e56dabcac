"""Create compressed snapshots and restore environments from them."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardveil import catalog
from wardveil.errors import DataValidationError, MissingInputError, require_settings
from wardveil.operators import Tables
from wardveil.operators.checks import count_rows
from wardveil.plans.databases import beside_other_databases, combine_databases, parts_of
from wardveil.sources.store import Partitioning, Store

COMPRESSION = "zstd"

_ROW_COUNTS_TABLE = "row_counts"


def take_snapshot(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    snapshot: str,
    partition_by: Partitioning | None = None,
) -> None:
    """Write a compressed snapshot of the tables with their schemas, partitioning and row counts.

    Row counts are observed during the write. Partitioned tables are counted afterwards, because an
    observation between the scan and the sort costs more than reopening their files.
    """
    observations = {
        name: Observation() for name in tables if not (partition_by or {}).get(name)
    }
    observed_tables = {
        name: tables[name].observe(observations[name], F.count("*").alias("rows"))
        for name in observations
    }
    with Store(spark, snapshot).draft(start_empty=True) as transaction:
        written_tables = transaction.write(
            {**tables, **observed_tables},
            partition_by=partition_by,
            compression=COMPRESSION,
        )
        counts = count_rows(
            {name: written_tables[name] for name in tables if name not in observations}
        )
        transaction.notes[_ROW_COUNTS_TABLE] = counts | {
            name: observations[name].get["rows"] for name in observations
        }


def _read_validated_tables(snapshot: Store, databases: Collection[str]) -> Tables:
    """Read the snapshot tables of ``databases`` (all if empty) and validate their row counts."""
    expected_counts = snapshot.notes.get(_ROW_COUNTS_TABLE)
    path = snapshot.location.path
    if expected_counts is None:
        raise MissingInputError(f"{path} is not a finished snapshot")
    unshared_tables = expected_counts.keys() - set(catalog.SHARED_TABLES)
    missing_databases = [
        database for database in databases if not parts_of([database], unshared_tables)
    ]
    if missing_databases:
        raise MissingInputError(
            f"{path} has no database {', '.join(missing_databases)}"
        )
    tables = snapshot.tables(
        parts_of(databases, expected_counts) if databases else expected_counts
    )
    mismatched_tables = [
        name
        for name, count in count_rows(tables).items()
        if count != expected_counts[name]
    ]
    if mismatched_tables:
        raise DataValidationError(
            f"{path} is incomplete: wrong row count in {', '.join(mismatched_tables)}"
        )
    return combine_databases([(databases or catalog.DATABASES, tables)])


def restore_snapshot(
    spark: SparkSession, snapshot: str, target: str, *databases: str
) -> Tables:
    """Restore the given databases, or the entire target if none are given, and return their tables.

    The snapshot defines the available databases, their tables and the partitioning. Tables of a
    restored database that are absent from the snapshot are dropped; other databases keep their
    tables and their rows in shared tables. Readers see the old state until the restore commits.
    The restore fails if any table to be replaced exists in the target as a plain export, since
    those files would be left behind.
    """
    require_settings(snapshot=snapshot, target=target)
    snapshot_store = Store(spark, snapshot)
    target_store = Store(spark, target)
    tables = _read_validated_tables(snapshot_store, databases)
    tables_to_replace = (
        parts_of(databases, target_store.names) if databases else target_store.names
    )
    target_store.expect_no_plain_files([*tables, *tables_to_replace])
    with target_store.draft(start_empty=not databases) as transaction:
        transaction.drop(tables_to_replace)
        restored_tables = beside_other_databases(tables, databases, target_store)
        return transaction.write(
            restored_tables, partition_by=snapshot_store.partitioning(tables)
        )
