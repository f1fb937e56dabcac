"""Shared helpers for creating person and name records in the patient and staff loads."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardveil import catalog
from wardveil.functions.dates import as_timestamp_ntz
from wardveil.functions.draws import deterministic_uuid
from wardveil.operators.numbering import get_max_id
from wardveil.plans.loading.uploads import POSITION_COLUMNS
from wardveil.session import run_concurrently
from wardveil.sources.store import Store


def with_next_ids(
    lines: DataFrame, sequence_column: str, store: Store, **id_columns: str
) -> DataFrame:
    """Add an ID column for each ``table=column``, set to the table's max ID plus ``sequence_column``."""

    def get_table_max_id(table: str) -> int:
        return get_max_id(store.read(table), id_columns[table]) if table in store else 0

    max_ids = run_concurrently(store.spark, id_columns, get_table_max_id)
    return lines.withColumns(
        {
            id_columns[t]: F.col(sequence_column) + max_id
            for t, max_id in max_ids.items()
        }
    )


def derive_uuid(id_column: str) -> Column:
    """Return a deterministic UUID for a new record, so that task retries produce the same value."""
    return deterministic_uuid(id_column, id_column, *POSITION_COLUMNS).alias("uuid")


def audit_columns(today: date) -> dict[str, Column]:
    """Return the ``creator`` and ``date_created`` audit columns for loaded records."""
    creator = F.lit(catalog.SYSTEM_ACCOUNT_ID).cast("bigint")
    return {"creator": creator, "date_created": as_timestamp_ntz(today)}


def current_flags() -> tuple[Column, Column]:
    """Return the flags that mark a name, identifier or address as preferred and not voided."""
    return F.lit(1).alias("preferred"), F.lit(0).alias("voided")
