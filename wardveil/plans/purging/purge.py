"""Job that removes all patient data while retaining staff and configuration."""

import logging
from collections.abc import Collection, Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardveil import catalog
from wardveil.errors import DataValidationError, JobError, require_settings
from wardveil.operators import Tables, deletes, union_all
from wardveil.operators.checks import ForeignKey, check_foreign_keys, content_hash
from wardveil.operators.masks import set_where, suppress_columns
from wardveil.plans.databases import beside_other_databases, parts_of
from wardveil.plans.purging import patient_tables
from wardveil.session import run_concurrently
from wardveil.sources.store import Draft, Partitioning, Store

log = logging.getLogger(__name__)


class FeedPurgeConfig(NamedTuple):
    """Event categories to purge from a database, and the feeds whose cursors are deleted."""

    categories: tuple[str, ...]
    addresses: tuple[str, ...]
    ignore_case: bool = False


_PATIENT_FEEDS = ("atomfeed/patient/recent", "atomfeed/encounter/recent")

# Only the clinical database uses case-insensitive string comparison.
FEEDS = {
    "clinical": FeedPurgeConfig(
        ("patient", "encounter"), ("feed/patient/recent",), ignore_case=True
    ),
    "lab": FeedPurgeConfig(("patient",), _PATIENT_FEEDS),
    "erp": FeedPurgeConfig(("product",), _PATIENT_FEEDS),
}

LAB_PATIENT_COLUMNS = ("lab_patient_id", "uuid", "gender", "birth_date", "death_date")
STOCK_FACTS = ("quant", "valuation")
FREE_BED = "AVAILABLE"


class PurgeFailed(JobError):
    """Raised when a purge fails. ``errors`` maps each failed database to its exception."""

    def __init__(self, errors: Mapping[str, Exception]):
        super().__init__(
            "; ".join(f"{name} failed: {error}" for name, error in errors.items())
        )
        self.errors = dict(errors)


def drop_events(
    events: DataFrame, database: str, extra_categories: Collection[str] = ()
) -> DataFrame:
    """Drop a database's events in its configured purge categories and in ``extra_categories``."""
    feed_config = FEEDS[database]
    in_database = F.col("db_name") == database
    categories = [*feed_config.categories, *extra_categories]
    return deletes.delete_by_category(
        events, "category", categories, feed_config.ignore_case, in_database
    )


def _list_patient_tables(table_names: Iterable[str], database: str) -> list[str]:
    return catalog.filter_listed_tables(
        table_names, database, patient_tables.BY_DATABASE[database]
    )


def _clear_patient_tables_and_feeds(
    tables: Mapping[str, DataFrame],
    database: str,
    extra_categories: Collection[str] = (),
) -> Tables:
    """Truncate one database's patient tables and purge its feed events and cursors."""
    feed_config = FEEDS[database]
    is_cursor = (F.col("entity") == "marker") & (F.col("db_name") == database)
    return {
        **deletes.truncate_tables(tables, _list_patient_tables(tables, database)),
        "event_records": drop_events(
            tables["event_records"], database, extra_categories
        ),
        "master_data": deletes.delete_by_pattern(
            tables["master_data"],
            "entry_name",
            feed_config.addresses,
            feed_config.ignore_case,
            is_cursor,
        ),
    }


def staff_ids(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Return the person IDs of clinical users and providers, which a purge must retain."""
    return [
        catalog.filter_accounts(tables["user_account"], "clinical_user").select(
            "person_id"
        ),
        tables["person"].filter("is_provider").select("person_id"),
    ]


def user_partner_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the partner IDs referenced by ERP user accounts."""
    return catalog.filter_accounts(tables["user_account"], "erp_user").select(
        "partner_id"
    )


def purge_clinical(tables: Mapping[str, DataFrame]) -> Tables:
    """Keep only staff and the system person, clear patient feeds and mark all beds available."""
    staff_id_dfs = staff_ids(tables)
    system_ids = [catalog.SYSTEM_PERSON_ID]
    detail_columns = ["addresses", "attributes"]
    person_df = deletes.delete_except_ids(
        tables["person"], detail_columns, "person_id", system_ids
    )
    person_df = deletes.keep_referenced(
        person_df, "person_id", staff_id_dfs, "person_id", system_ids
    )
    purged = _clear_patient_tables_and_feeds(tables, "clinical")
    return {
        **purged,
        "person": set_where(person_df, {"is_patient": False}),
        "person_name": deletes.keep_referenced(
            tables["person_name"],
            "person_id",
            staff_id_dfs,
            "person_name_id",
            system_ids,
        ),
        "master_data": set_where(
            purged["master_data"], {"entry_value": FREE_BED}, F.col("entity") == "bed"
        ),
    }


def purge_lab(tables: Mapping[str, DataFrame]) -> Tables:
    """Keep only providers, remove their own patient data and clear the patient feeds."""
    providers_df = suppress_columns(
        tables["lab_person"].filter("is_provider"), LAB_PATIENT_COLUMNS
    )
    detail_columns = ["identities", "address_lines"]
    return {
        **_clear_patient_tables_and_feeds(tables, "lab"),
        "lab_person": deletes.delete_except_ids(
            providers_df, detail_columns, "lab_person_id"
        ),
    }


def purge_erp(
    tables: Mapping[str, DataFrame], drop_categories: Collection[str] = ()
) -> Tables:
    """Keep only the company, users' partners and stock, and clear the feeds.

    ``sale_order`` and ``invoice`` events contain card numbers: list them in ``drop_categories``.
    Stock lines should not reference a document or partner, so any such reference is cleared.
    """
    company_ids = [catalog.COMPANY_PARTNER_ID]
    partners_df = deletes.keep_referenced(
        tables["res_partner"],
        "partner_id",
        [user_partner_ids(tables)],
        "partner_id",
        company_ids,
    )
    stock_df = tables["erp_line"].filter(F.col("fact").isin(*STOCK_FACTS))
    return {
        **_clear_patient_tables_and_feeds(tables, "erp", drop_categories),
        "res_partner": deletes.delete_except_ids(
            partners_df, ["addresses"], "partner_id"
        ),
        "erp_line": suppress_columns(stock_df, ["doc_id", "partner_id"]),
    }


def purge_tables(
    tables: Tables,
    databases: Collection[str] = catalog.DATABASES,
    drop_categories: Collection[str] = (),
) -> Tables:
    """Purge each given database. Raises ``PurgeFailed`` listing those that hit a Spark error."""
    purge_steps = {
        "clinical": purge_clinical,
        "lab": purge_lab,
        "erp": partial(purge_erp, drop_categories=drop_categories),
    }
    errors = {}
    for database in databases:
        try:
            tables = purge_steps[database](tables)
        except PySparkException as error:
            errors[database] = error
    _raise_on_errors(errors, databases)
    return tables


def preview(tables: Tables) -> DataFrame:
    """Count the records a purge would add, remove, change and leave unchanged per core table.

    Each row's original content hash is carried through the purge and compared with its new hash.
    This avoids joining a table to its purged copy, and truncated tables only need a row count.
    """
    hashes = {name: content_hash(df.schema.fields) for name, df in tables.items()}
    purged = purge_tables(
        {name: tables[name].withColumn("_old", hashes[name]) for name in tables}
    )

    def count_changes(name: str) -> DataFrame:
        def count_records(condition: Column) -> Column:
            if name == "event_records":
                return F.count_distinct(F.when(condition, F.col("event_id")))
            return F.count_if(condition)

        is_unchanged = F.col("_old") == hashes[name]
        before_df = tables[name].agg(count_records(F.lit(True)).alias("before"))
        after_df = purged[name].agg(
            count_records(~is_unchanged).alias("changed"),
            count_records(is_unchanged).alias("unchanged"),
        )
        return before_df.unionByName(after_df, True).withColumn(
            "table_name", F.lit(name)
        )

    before_count, changed_count, unchanged_count = map(
        F.sum, ("before", "changed", "unchanged")
    )
    return (
        union_all(map(count_changes, tables))
        .groupBy("table_name")
        .agg(
            F.lit(0).cast("bigint").alias("added"),
            (before_count - changed_count - unchanged_count).alias("removed"),
            changed_count.alias("changed"),
            unchanged_count.alias("unchanged"),
        )
    )


def expect_no_new_orphans(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> None:
    """Raise ``DataValidationError`` if ``after`` references a parent found only in ``before``."""
    account_kind = F.col("account_kind")
    users_df = suppress_columns(
        after["user_account"], ["person_id"], account_kind != "clinical_user"
    )
    users_df = suppress_columns(users_df, ["partner_id"], account_kind != "erp_user")
    child_tables = {**after, "user_account": users_df}

    def count_orphans(
        foreign_keys: list[ForeignKey], parent_tables: Mapping[str, DataFrame]
    ) -> dict[str, int]:
        results = (
            check_foreign_keys(child_tables, foreign_keys, parent_tables).collect()
            if foreign_keys
            else []
        )
        return {row.child: row.orphan_rows for row in results}

    foreign_keys = [
        fk for fk in catalog.FOREIGN_KEYS if fk.child in after and fk.parent in after
    ]
    current = count_orphans(foreign_keys, after)
    baseline = count_orphans([fk for fk in foreign_keys if current[fk.name]], before)
    violations = [
        f"{current[name] - count} in {name}"
        for name, count in baseline.items()
        if current[name] > count
    ]
    if violations:
        raise DataValidationError(
            f"the purge would leave new orphans: {', '.join(violations)}"
        )


def _write_by_database(
    draft: Draft, purged: Tables, databases: Collection[str], partitioning: Partitioning
) -> Tables:
    """Write all tables, attributing each failure to the databases that have rows in that table."""
    errors = {}

    def try_write_table(name: str) -> DataFrame | None:
        try:
            return draft.write({name: purged[name]}, partition_by=partitioning)[name]
        except Exception as error:
            owners = [
                database
                for database in databases
                if catalog.belongs_to_database(database, name)
            ]
            errors.update(dict.fromkeys(owners or databases, error))
            return None

    written_tables = run_concurrently(
        purged["master_data"].sparkSession, purged, try_write_table
    )
    _raise_on_errors(errors, databases)
    return written_tables


def _raise_on_errors(
    errors: Mapping[str, Exception], databases: Collection[str]
) -> None:
    if errors:
        for database in databases:
            log.error(
                "%s: %s", database, "failed" if database in errors else "held back"
            )
        raise PurgeFailed(errors) from next(iter(errors.values()))


def _names_to_purge(store: Store, databases: Collection[str]) -> list[str]:
    names = list(catalog.get_tables(databases))
    names += [name for name in catalog.get_optional_tables(databases) if name in store]
    names += [
        name for name in store.names if catalog.split_table_name(name)[0] in databases
    ]
    return names + [
        name
        for database in databases
        for name in _list_patient_tables(store.names, database)
    ]


def purge_patient_data(
    spark: SparkSession,
    source: str,
    target: str,
    databases: Collection[str] = catalog.DATABASES,
    drop_categories: Collection[str] = (),
    carry: Collection[str] = (),
) -> Tables:
    """Publish a copy of the given databases without patient data, and return its tables.

    ``drop_categories`` lists additional ERP event categories to drop, and ``carry`` additional
    tables to copy. Known patient tables are truncated. Other databases' data in the target is
    preserved. Publishing is atomic across the given databases, and happens only after validating
    that the purge orphaned no rows.
    """
    require_settings(source=source, target=target)
    source_store = Store(spark, source)
    target_store = Store(spark, target)
    tables = source_store.tables([*_names_to_purge(source_store, databases), *carry])
    target_store.expect_no_plain_files(tables)
    purged = purge_tables(tables, databases, drop_categories)
    purged = beside_other_databases(purged, databases, target_store)
    with target_store.draft(
        start_empty=set(databases) == set(catalog.DATABASES)
    ) as draft:
        draft.drop(parts_of(databases, target_store.names))
        written_tables = _write_by_database(
            draft, purged, databases, source_store.partitioning(tables)
        )
        expect_no_new_orphans(tables, written_tables)
    for database in databases:
        log.info("%s: purged", database)
    return written_tables
