"""Command-line interface with one subcommand per job."""

import logging
import os
import sys
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from inspect import signature
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from wardveil import catalog
from wardveil.errors import JobError, require_settings
from wardveil.functions.draws import KeyedRandom
from wardveil.plans import discover_queries
from wardveil.plans.databases import compare_databases
from wardveil.plans.loading import (
    concepts,
    encounters,
    links,
    patients,
    ranges,
    staff,
    uploads,
)
from wardveil.plans.masking import deidentify, refresh
from wardveil.plans.masking.accounts import LOCKED, Credentials
from wardveil.plans.masking.crosswalk import AddressRule
from wardveil.plans.purging import cascade, erase, purge, subset
from wardveil.plans.reports import dashboards
from wardveil.plans.restoring import live, snapshots
from wardveil.session import build_session
from wardveil.sources.jdbc import SqlDatabase
from wardveil.sources.scratch import Scratch
from wardveil.sources.store import Store, scan_table, read_tables
from wardveil.streaming import forwarding, loading, totals
from wardveil.streaming.runner import read_parquet_stream

# Read secrets from the environment because command-line arguments are visible to other users.
SECRET_ENV_VAR = "WARDVEIL_SECRET"
CREDENTIAL_ENV_VARS = {"user": "WARDVEIL_DB_USER", "password": "WARDVEIL_DB_PASSWORD"}

Option = tuple[str, dict[str, Any]]
Command = Callable[[SparkSession, Namespace], None]

_COMMANDS: dict[str, tuple[Command, Sequence[Option]]] = {}


def _command(name: str, *options: Option) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _option(flag: str, help_text: str, **kwargs: Any) -> Option:
    return flag, {"help": help_text, **kwargs}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return key, value


def _key_value_option(flag: str, help_text: str, metavar: str) -> Option:
    return _option(
        flag,
        help_text,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar=metavar,
    )


def _secret() -> str:
    require_settings(**{SECRET_ENV_VAR: os.environ.get(SECRET_ENV_VAR)})
    return os.environ[SECRET_ENV_VAR]


def _print_all(df: DataFrame) -> None:
    """Print all rows tab-separated, fetching one partition at a time to the driver."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


SOURCE = _option("--source", "folder of tables to read", required=True)
TARGET = _option("--target", "folder to publish to", required=True)
STORE = _option("--store", "folder of tables to change", required=True)
SNAPSHOT = _option("--snapshot", "folder of the snapshot", required=True)
FILES = _option("--files", "CSV file or folder of CSV files", required=True)
TODAY = _option("--today", "YYYY-MM-DD", type=date.fromisoformat, default=date.today())
LOCATION = _option(
    "--location", "for encounters without one", default=encounters.DEFAULT_LOCATION
)
MASKING_OPTIONS = (
    TARGET,
    TODAY,
    _option(
        "--carry",
        "tables to copy as they are",
        nargs="*",
        default=deidentify.CARRIED_TABLES,
    ),
    _option(
        "--empty",
        "tables to copy without rows",
        nargs="*",
        default=deidentify.MESSAGE_TABLES,
    ),
    _option(
        "--substitutes",
        "text file with one name per line, to use instead of the real names",
    ),
    _option(
        "--independent-names",
        "draw each part of a name separately",
        action="store_true",
    ),
    _option("--shift-visits", "also move the dates of visits", action="store_true"),
    _option(
        "--scrub-text",
        "also replace card numbers in notes and events",
        action="store_true",
    ),
    _option(
        "--require-address", "address that a link needs", choices=get_args(AddressRule)
    ),
    _option(
        "--password-hash", "what masked accounts get", default=LOCKED.password_hash
    ),
    _option("--salt", "the salt of that hash", default=LOCKED.salt),
)


def _mask(
    spark: SparkSession,
    args: Namespace,
    sources: dict[str, str],
    profile: deidentify.Profile,
) -> None:
    profile = replace(
        profile,
        independent_names=args.independent_names,
        shift_visits=args.shift_visits,
        scrub_text=args.scrub_text,
        require_address=args.require_address or profile.require_address,
        credentials=Credentials(args.password_hash, args.salt),
    )
    substitutes = spark.read.text(args.substitutes) if args.substitutes else None
    options = {"carry": args.carry, "empty": args.empty, "substitutes": substitutes}
    masked_tables = deidentify.deidentify(
        spark, sources, args.target, _secret(), args.today, profile, **options
    )
    masked_tables[deidentify.LINK_REPORT].groupBy("db_name", "name_rule").count().show()


@_command("deidentify", SOURCE, *MASKING_OPTIONS)
def _deidentify(spark: SparkSession, args: Namespace) -> None:
    """Publish a masked copy of all three databases."""
    _mask(spark, args, dict.fromkeys(catalog.DATABASES, args.source), deidentify.FULL)


@_command(
    "deidentify-lite",
    *(
        _option(f"--{name}", "folder of its tables", required=True)
        for name in catalog.DATABASES
    ),
    *MASKING_OPTIONS,
)
def _deidentify_lite(spark: SparkSession, args: Namespace) -> None:
    """Publish a masked copy with short names, also masking other ERP parties."""
    _mask(
        spark,
        args,
        {name: getattr(args, name) for name in catalog.DATABASES},
        deidentify.LITE,
    )


@_command("refresh", SOURCE, TARGET, TODAY)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Upsert new and changed records into a masked person table."""
    person = scan_table(spark, args.source, "person")
    target_store = Store(spark, args.target)
    refresh.refresh_people(
        person, target_store, KeyedRandom(_secret()), args.today, args.today
    )


@_command(
    "purge",
    SOURCE,
    TARGET,
    _option("--databases", "only these", nargs="+", choices=catalog.DATABASES),
    _option(
        "--drop-categories",
        "further erp event categories to drop",
        nargs="+",
        default=(),
    ),
    _option("--carry", "further tables to copy", nargs="+", default=()),
)
def _purge(spark: SparkSession, args: Namespace) -> None:
    """Publish a copy without any patient data."""
    databases = args.databases or catalog.DATABASES
    purge.purge_patient_data(
        spark, args.source, args.target, databases, args.drop_categories, args.carry
    )


@_command("erase-voided", SOURCE, TARGET)
def _erase_voided(spark: SparkSession, args: Namespace) -> None:
    """Publish a copy without the voided patients."""
    output_tables = erase.erase_voided_patients(spark, args.source, args.target)
    output_tables[erase.ERASED].groupBy("table_name").count().show()


@_command(
    "subset", SOURCE, TARGET, _option("--one-in", "share to pick", type=int, default=10)
)
def _subset(spark: SparkSession, args: Namespace) -> None:
    """Publish a sample of patients with all their records."""
    subset.extract_demo_subset(spark, args.source, args.target, args.one_in)


@_command(
    "truncate",
    STORE,
    _option("--tables", "tables to empty", nargs="+", required=True),
    _option("--databases", "empty just the listed tables, in each of these", nargs="+"),
)
def _truncate(spark: SparkSession, args: Namespace) -> None:
    """Truncate ERP tables with cascade, or only the listed tables in any database."""
    store = Store(spark, args.store)
    if args.databases:
        cascade.truncate_listed_tables(
            store, dict.fromkeys(args.databases, args.tables)
        )
    else:
        _print_all(cascade.truncate_erp_tables(store, args.tables))


@_command("snapshot", SOURCE, SNAPSHOT, _option("--tables", "only these", nargs="+"))
def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Take a compressed snapshot."""
    store = Store(spark, args.source)
    tables = store.tables(args.tables)
    snapshots.take_snapshot(spark, tables, args.snapshot, store.partitioning(tables))


@_command(
    "restore",
    SNAPSHOT,
    TARGET,
    _option("--databases", "only these", nargs="+", default=()),
)
def _restore(spark: SparkSession, args: Namespace) -> None:
    """Replace the target's tables with a snapshot."""
    snapshots.restore_snapshot(spark, args.snapshot, args.target, *args.databases)


@_command("branch", SOURCE, TARGET)
def _branch(spark: SparkSession, args: Namespace) -> None:
    """Create a shallow clone that shares the source's files, for testing loads."""
    Store(spark, args.source).branch(args.target)


@_command(
    "compare", SOURCE, _option("--to", "folder with a later state", required=True)
)
def _compare(spark: SparkSession, args: Namespace) -> None:
    """Count the records that differ, such as those a restore would roll back."""
    compare_databases(
        read_tables(spark, args.source), read_tables(spark, args.to)
    ).show()


@_command(
    "compact", STORE, _option("--tables", "tables to rewrite", nargs="+", required=True)
)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact tables that have accumulated small files from repeated appends."""
    store = Store(spark, args.store)
    with store.draft() as draft:
        draft.write({name: store.read(name).hint("rebalance") for name in args.tables})


@_command("superseded", STORE)
def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List the directories that a store no longer references."""
    for directory in Store(spark, args.store).superseded():
        print(directory)


@_command(
    "copy-live",
    _option("job", "what to do on the way", choices=("deidentify", "purge")),
    _key_value_option("--read", "a live database", "DATABASE=JDBC_URL"),
    _key_value_option("--write", "an empty database", "DATABASE=JDBC_URL"),
    _option("--connections", "per table", type=int, default=8),
    TODAY,
)
def _copy_live(spark: SparkSession, args: Namespace) -> None:
    """Populate empty SQL databases with a masked or purged copy of live databases."""
    credentials = {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    sources, targets = (
        {
            name: SqlDatabase(url, credentials, args.connections)
            for name, url in database_urls
        }
        for database_urls in (args.read, args.write)
    )
    if args.job == "purge":
        job = partial(purge.purge_patient_data, spark, databases=list(sources))
    else:
        job = partial(
            deidentify.deidentify_full, spark, secret=_secret(), today=args.today
        )
    live.copy_databases(spark, sources, targets, job)


def _load(
    spark: SparkSession,
    args: Namespace,
    file_kind: str,
    loader: Callable,
    *loader_args: Any,
) -> None:
    with Scratch(spark) as scratch:
        lines = uploads.read_uploads(spark, args.files, file_kind, scratch)
        results = loader(Store(spark, args.store), lines, *loader_args)
    results.groupBy(
        "status" if "status" in results.columns else "action"
    ).count().show()


@_command(
    "validate",
    _option("kind", "kind of file", choices=list(uploads.LAYOUTS)),
    FILES,
    _option("--output", "new folder for the result; without it all of it is printed"),
)
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate the structure of CSV files without loading them."""
    with Scratch(spark) as scratch:
        lines = uploads.read_uploads(spark, args.files, args.kind, scratch)
        if args.output:
            uploads.validate_files(lines).write.parquet(args.output)
        else:
            _print_all(uploads.validate_files(lines))


@_command(
    "load-ranges",
    STORE,
    FILES,
    _option("--merge", "replace equal bands", action="store_true"),
)
def _load_ranges(spark: SparkSession, args: Namespace) -> None:
    """Load reference ranges for lab results."""
    _load(
        spark,
        args,
        "range",
        ranges.upsert_ranges if args.merge else ranges.import_ranges,
    )


@_command("mark-saleable", STORE, FILES)
def _mark_saleable(spark: SparkSession, args: Namespace) -> None:
    """Mark the listed concepts as saleable."""
    _load(spark, args, "concept", concepts.insert_missing_attribute)


@_command(
    "load-patients",
    STORE,
    FILES,
    _option("--encounters", "encounter files to load once the patients are in"),
    LOCATION,
    TODAY,
)
def _load_patients(spark: SparkSession, args: Namespace) -> None:
    """Register patients, then load their encounters if provided."""
    if not args.encounters:
        _load(spark, args, "patient", patients.import_patients, args.today)
        return
    with Scratch(spark) as scratch:
        encounter_lines = uploads.read_uploads(
            spark, args.encounters, "encounter", scratch
        )
        loader = encounters.import_patients_then_encounters
        _load(
            spark, args, "patient", loader, encounter_lines, args.today, args.location
        )


@_command("load-encounters", STORE, FILES, LOCATION, TODAY)
def _load_encounters(spark: SparkSession, args: Namespace) -> None:
    """Load encounters for registered patients."""
    _load(
        spark,
        args,
        "encounter",
        encounters.import_encounters,
        args.today,
        args.location,
    )


@_command(
    "seed",
    STORE,
    FILES,
    TODAY,
    _key_value_option("--add", "such as role=Nurse", "ENTITY=NAME"),
    _option("--password-hash", "what new accounts get; without it they cannot log in"),
    _option("--salt", "the salt of that hash"),
)
def _seed(spark: SparkSession, args: Namespace) -> None:
    """Seed staff, visit types, locations and roles."""
    entities = {
        entity: [n for e, n in args.add if e == entity] for entity, _ in args.add
    }
    credentials = None
    if args.password_hash or args.salt:
        require_settings(password_hash=args.password_hash, salt=args.salt)
        credentials = Credentials(args.password_hash, args.salt)
    _load(spark, args, "staff", staff.seed_database, args.today, entities, credentials)


@_command(
    "link",
    STORE,
    FILES,
    _key_value_option("--prefix-length", "of identifiers", "PREFIX=LENGTH"),
)
def _link(spark: SparkSession, args: Namespace) -> None:
    """Grant roles and privileges and tag locations."""
    lengths = {prefix: int(length) for prefix, length in args.prefix_length}
    _load(spark, args, "link", links.link_setup_rows, lengths)


@_command(
    "dashboard",
    _option("name", "which one", choices=list(dashboards.DASHBOARDS)),
    SOURCE,
    TARGET,
    TODAY,
    _option("--days", "length of the period that ends today", type=int),
    _key_value_option("--filter", "such as country=3,7", "DIMENSION=IDS"),
)
def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh all panels of a dashboard."""
    filters = {
        dimension: [int(raw_id) for raw_id in ids.split(",")]
        for dimension, ids in args.filter
    }
    dashboards.refresh_dashboard(
        spark, args.name, args.source, args.target, args.today, args.days, filters
    )["scorecards"].show()


_STREAM_SOURCE_TABLES = {
    "events": "event_records",
    "people": "person",
    "encounters": "upload_line",
    "sales": "erp_line",
    "inventory": "erp_line",
    "activity": "event_records",
}


@_command(
    "stream",
    _option("name", "which one", choices=list(_STREAM_SOURCE_TABLES)),
    _option("--inbox", "folder in which Parquet files arrive", required=True),
    TARGET,
    _option("--lookups", "folder of tables; needed for encounters and inventory"),
    _option(
        "--interval",
        "such as '1 minute'; without it the stream ends when it has caught up",
    ),
    LOCATION,
    TODAY,
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query, resuming from its checkpoint."""
    stream_df = read_parquet_stream(spark, args.inbox, _STREAM_SOURCE_TABLES[args.name])
    read_lookup = partial(scan_table, spark, args.lookups)
    sink_options = {"target": args.target, "interval": args.interval}
    match args.name:
        case "events":
            query = forwarding.forward_events(stream_df, **sink_options)
        case "people":
            query = forwarding.write_masked_people(
                stream_df, secret=_secret(), today=args.today, **sink_options
            )
        case "encounters":
            identifiers = read_lookup("patient_identifier")
            query = loading.load_encounters(
                stream_df, identifiers, default_location=args.location, **sink_options
            )
        case "sales":
            query = totals.track_sales(stream_df, **sink_options)
        case "inventory":
            query = totals.track_inventory(
                stream_df, read_lookup("master_data"), **sink_options
            )
        case _:
            query = totals.track_events(stream_df, **sink_options)
    query.awaitTermination()


@_command(
    "query",
    _option(
        "name", "one of those below", choices=sorted(discover_queries()), metavar="NAME"
    ),
    SOURCE,
    TODAY,
    _option(
        "--output",
        "new folder for the whole result; without it the first rows are shown",
    ),
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a single report, audit or preview."""
    query = discover_queries()[args.name]
    parameters = signature(query).parameters
    kwargs = {"today": args.today} if "today" in parameters else {}
    if "secret" in parameters:
        kwargs["secret"] = _secret()
    result = query(spark, args.source, **kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(100, truncate=False)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = ArgumentParser(prog="wardveil")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    query_summaries = (
        f"{name}: {query.__doc__.splitlines()[0]}"
        for name, query in discover_queries().items()
    )
    subparsers.choices["query"].epilog = "\n".join(query_summaries)
    subparsers.choices["query"].formatter_class = RawDescriptionHelpFormatter
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wardveil").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"wardveil {args.command}")
    try:
        args.run(spark, args)
    except JobError as error:
        print(f"wardveil {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
