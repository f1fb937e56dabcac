"""Jobs that truncate tables, either from an explicit list or by cascading over ERP foreign keys."""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardveil import catalog
from wardveil.errors import MissingInputError
from wardveil.operators import Tables
from wardveil.operators.checks import row_counts
from wardveil.operators.deletes import reached_among, referencing_tables
from wardveil.plans.databases import parts_of, table_references
from wardveil.sources.scratch import Scratch
from wardveil.sources.store import Store

log = logging.getLogger(__name__)

# Audit table listing each table the latest cascade reached and its minimum number of foreign key
# hops. ``rows_removed`` is null for tables that are not in the store.
EMPTIED = "emptied_tables"


def _resolve_table_name(store: Store, database: str, table: str) -> str | None:
    """Return the stored name of a database's table, or ``None`` if it is not in the store.

    Falls back to the unqualified name unless that belongs to another database.
    """
    if catalog.qualify_table_name(database, table) in store:
        return catalog.qualify_table_name(database, table)
    has_owner = catalog.split_table_name(table)[0] or parts_of(
        catalog.DATABASES, [table]
    )
    in_database = catalog.belongs_to_database(database, table) or not has_owner
    return table if table in store and in_database else None


def _split_by_database(
    df: DataFrame, table_name: str, database: str
) -> tuple[DataFrame, DataFrame]:
    """Split a stored table into the rows owned by ``database`` and the remaining rows."""
    if table_name not in catalog.SHARED_TABLES:
        return df, df.limit(0)
    in_database = catalog.owning_database(table_name) == database
    return df.filter(in_database), df.filter(~in_database)


def truncate_listed_tables(
    store: Store, tables_by_database: Mapping[str, Collection[str]]
) -> list[str]:
    """Atomically truncate the tables listed for each database and return any missing table names.

    Schemas are preserved. Unlisted tables and same-named tables in other databases are unchanged.
    Raises ``MissingInputError`` if the store has no tables at all for a listed database.
    """
    unknown_databases = [
        database
        for database in tables_by_database
        if not parts_of([database], store.names)
    ]
    if unknown_databases:
        raise MissingInputError(
            f"{store.location.path} has no database {', '.join(unknown_databases)}"
        )
    truncated, missing_tables = {}, []
    for database, tables in tables_by_database.items():
        for table in dict.fromkeys(tables):
            if name := _resolve_table_name(store, database, table):
                df = truncated[name] if name in truncated else store.read(name)
                _, truncated[name] = _split_by_database(df, name, database)
            else:
                missing_tables.append(catalog.qualify_table_name(database, table))
    store.expect_no_plain_files(truncated)
    with store.draft() as draft:
        draft.write(truncated)
    if missing_tables:
        log.warning("Listed but absent: %s", ", ".join(missing_tables))
    return missing_tables


def truncate_referencing_tables(store: Store, reachable_tables: DataFrame) -> DataFrame:
    """Truncate the ERP tables found by ``referencing_tables`` and return a report of all of them.

    Schemas are preserved. Only ERP-owned accounts are removed from the shared accounts table.
    Other databases' tables, events and configuration are never modified.
    """
    tables = {catalog.split_table_name(name)[1] for name in store.names}
    tables -= {"event_records", "master_data"}
    removed: Tables = {}
    truncated: Tables = {}
    for table in reached_among(reachable_tables, tables):
        if name := _resolve_table_name(store, "erp", table):
            removed[table], truncated[name] = _split_by_database(
                store.read(name), name, "erp"
            )
    report = reachable_tables.groupBy("table_name").agg(F.min("hops").alias("hops"))
    if removed:
        report = report.join(row_counts(removed, "rows_removed"), "table_name", "left")
    else:
        report = report.withColumn("rows_removed", F.lit(None).cast("bigint"))
    store.expect_no_plain_files(truncated)
    with store.draft() as draft:
        return draft.write({**truncated, EMPTIED: report})[EMPTIED]


def truncate_erp_tables(store: Store, root_tables: Collection[str]) -> DataFrame:
    """Truncate ``root_tables``, cascading over ERP foreign keys, and report all tables reached."""
    references = table_references(store.read("master_data"), "erp")
    with Scratch(store.spark) as scratch:
        return truncate_referencing_tables(
            store, referencing_tables(root_tables, references, scratch)
        )
