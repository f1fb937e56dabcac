"""A versioned store of Parquet tables with atomic multi-table commits.

A job writes its tables to its own run directory and then commits a *release*: a small manifest
that lists the directories of every table. Readers use the latest release, so they never see partial
writes, appending does not rewrite existing rows, and nothing is overwritten or deleted::

    store/_releases/00000002.json
    store/run-<id>/person.parquet/...

A directory without releases is read as a plain export: one ``<table>.parquet`` per table. A table
may be partitioned into ``column=value`` directories; appends and overwrites preserve partitioning.
"""

import json
import re
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from wardveil.errors import (
    ConcurrentPublishError,
    MissingInputError,
    UnsafeTargetError,
    require_settings,
)
from wardveil.operators import Tables, union_all
from wardveil.session import run_concurrently
from wardveil.sources.locations import Location, RunDirectory

_VERSIONS_DIR = "_releases"
_PARQUET_SUFFIX = ".parquet"

# Spark writes empty strings to the null partition, so they are stored as this sentinel instead.
_EMPTY_PARTITION = "__EMPTY__"

# Number of appended directories of one generation that are compacted into one of the next.
_MERGE_FANOUT = 8

Partitioning = Mapping[str, Sequence[str]]


class _TableMetadata(NamedTuple):
    """A table's manifest entry. ``generations`` holds the trailing folders' compaction levels."""

    folders: Sequence[str]
    schema: dict | None = None
    partition_by: Sequence[str] | None = None
    generations: Sequence[int] = ()


def _replace_values(
    df: DataFrame, columns: Sequence[str], old: str, new: str
) -> DataFrame:
    for name in columns:
        if isinstance(df.schema[name].dataType, StringType):
            df = df.withColumn(name, F.when(df[name] == old, new).otherwise(df[name]))
    return df


class Store:
    """A snapshot of the tables in a directory, as of the latest release when it was opened.

    ``notes`` holds job metadata committed with a release, such as read offsets.
    """

    def __init__(self, spark: SparkSession, path: str):
        require_settings(path=path)
        self.spark = spark
        self.location = Location(spark, str(path))
        filenames = (self.location / _VERSIONS_DIR).names()
        versions = [
            int(name[:-5]) for name in filenames if re.fullmatch(r"\d+\.json", name)
        ]
        self._open(max(versions, default=0))

    def _open(self, version: int) -> None:
        self.release = version
        self.notes: dict[str, Any] = {}
        if version:
            manifest = json.loads(self._release_file(version).read_text())
            self._tables = {
                name: _TableMetadata(**table)
                for name, table in manifest["tables"].items()
            }
            self.notes = manifest["notes"]
        else:
            self._tables = {
                name: _TableMetadata([name + _PARQUET_SUFFIX])
                for name in self._exported()
            }

    def _exported(self) -> list[str]:
        names = self.location.names()
        return [
            name.removesuffix(_PARQUET_SUFFIX)
            for name in names
            if name.endswith(_PARQUET_SUFFIX)
        ]

    def refresh(self) -> None:
        """Load the latest release if another run has published a newer one."""
        latest = self.release
        while self._release_file(latest + 1).exists():
            latest += 1
        if latest > self.release:
            self._open(latest)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        self._expect([name])
        return self._scan(self._tables[name])

    def tables(self, names: Iterable[str] | None = None) -> Tables:
        """Read the named tables, or all tables by default."""
        names = self.names if names is None else list(dict.fromkeys(names))
        self._expect(names)
        return run_concurrently(self.spark, names, self.read)

    def partitioning(self, names: Iterable[str]) -> dict[str, Sequence[str]]:
        """Return the partition columns of each named table, skipping tables not in the store."""
        return {
            name: self._partition_columns(self._tables[name])
            for name in names
            if name in self
        }

    def expect_no_plain_files(self, names: Collection[str]) -> None:
        """Raise if a table to be replaced has a plain export, which other tools would still read."""
        exports = [name + _PARQUET_SUFFIX for name in self._exported() if name in names]
        if exports:
            raise UnsafeTargetError(
                f"the old rows would stay readable in {', '.join(exports)} of {self.location.path};"
                " publish to another folder"
            )

    @contextmanager
    def draft(self, start_empty: bool = False) -> Iterator["Draft"]:
        """Stage changes and commit them atomically if the block exits without an error."""
        draft = Draft(self, start_empty)
        try:
            yield draft
        except BaseException:
            draft.folder.remove()
            raise
        try:
            self._publish(draft.contents, draft.notes)
        except ConcurrentPublishError:
            draft.folder.remove()
            raise

    def branch(self, target: str, names: Iterable[str] | None = None) -> "Store":
        """Create a shallow clone that references this store's files, for zero-copy trial loads."""
        names = self.names if names is None else list(names)
        self._expect(names)
        root = self.location.uri()
        tables = {name: self._tables[name] for name in names}
        cloned_tables = {
            name: t._replace(folders=self._paths(t, root)) for name, t in tables.items()
        }
        branch = Store(self.spark, target)
        branch._publish(cloned_tables, {})
        return branch

    def superseded(self) -> list[str]:
        """List table directories that the latest release does not reference, for manual cleanup.

        A branch of this store or a running job may still be using them.
        """
        referenced = {
            folder for table in self._tables.values() for folder in table.folders
        }
        candidates = []
        for name in self.location.names():
            if name.startswith("run-"):
                candidates += [
                    f"{name}/{table}" for table in (self.location / name).names()
                ]
            elif name.endswith(_PARQUET_SUFFIX):
                candidates.append(name)
        return [
            (self.location / folder).path
            for folder in candidates
            if folder not in referenced
        ]

    def _expect(self, names: Iterable[str]) -> None:
        missing = [name for name in names if name not in self]
        if missing:
            raise MissingInputError(
                f"{self.location.path} has no table {', '.join(missing)}"
            )

    def _partition_columns(self, table: _TableMetadata) -> Sequence[str]:
        """Return the recorded partition columns, or infer them from an export's directory names."""
        if table.partition_by is not None:
            return table.partition_by
        folder = Location(self.spark, self._paths(table, self.location.path)[0])
        columns = []
        while "=" in (segment := folder.first_data_name()):
            folder = folder / segment
            columns = [*columns, segment.partition("=")[0]]
        return columns

    def _scan(self, table: _TableMetadata) -> DataFrame:
        reader = self.spark.read
        paths = self._paths(table, self.location.path)
        schema = StructType.fromJson(table.schema) if table.schema else None
        if schema:
            reader = reader.schema(schema)
        try:
            if not (partition_cols := self._partition_columns(table)):
                return reader.parquet(*paths)
            # Each directory is its own partition discovery root. Spark puts partition columns last.
            df = _replace_values(
                union_all(map(reader.parquet, paths)),
                partition_cols,
                _EMPTY_PARTITION,
                "",
            )
            return df.select(*schema.names) if schema else df
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise MissingInputError(
                f"{self.location.path} has lost a folder: {error}"
            ) from error

    @staticmethod
    def _paths(table: _TableMetadata, root: str) -> list[str]:
        return [
            folder if ":/" in folder else f"{root}/{folder}" for folder in table.folders
        ]

    def _release_file(self, version: int) -> Location:
        return self.location / _VERSIONS_DIR / f"{version:08d}.json"

    def _publish(
        self, tables: dict[str, _TableMetadata], notes: dict[str, Any]
    ) -> None:
        manifest = {
            "tables": {name: t._asdict() for name, t in tables.items()},
            "notes": notes,
        }
        if not self._release_file(self.release + 1).create_text(json.dumps(manifest)):
            raise ConcurrentPublishError(
                f"{self.location.path} changed during this run; run it again"
            )
        self.release, self._tables, self.notes = self.release + 1, tables, notes


class Draft:
    """Staged changes for a store's next release. Each table is written at most once."""

    def __init__(self, store: Store, start_empty: bool):
        self.store = store
        self.folder = RunDirectory(store.location, "run")
        self.contents = {} if start_empty else dict(store._tables)
        self.notes = {} if start_empty else dict(store.notes)

    def write(
        self,
        tables: Mapping[str, DataFrame],
        append: Collection[str] = (),
        partition_by: Partitioning | None = None,
        **options: str,
    ) -> Tables:
        """Overwrite tables, or append to those listed in ``append``.

        Appends match columns by name and fill columns missing from either side with nulls. A
        table keeps its partition columns unless it is overwritten and listed in ``partition_by``.
        Returns the written data so that it can be validated before the commit.
        """

        def write_table(name: str) -> DataFrame:
            df = tables[name]
            existing = self.contents.get(name)
            folder = f"{self.folder.name}/{name}{_PARQUET_SUFFIX}"
            partition_cols = self.store._partition_columns(existing) if existing else ()
            table = _TableMetadata([folder], partition_by=partition_cols)
            if name in append and existing:
                df, retained_folders, generations = self._appended(existing, df)
                table = table._replace(
                    folders=[*retained_folders, folder], generations=generations
                )
            elif name in (partition_by or {}):
                table = table._replace(partition_by=partition_by[name])
            encoded_df = _replace_values(df, table.partition_by, "", _EMPTY_PARTITION)
            writer = encoded_df.write.options(**options).partitionBy(
                *table.partition_by
            )
            writer.parquet((self.store.location / folder).path)
            self.contents[name] = table._replace(
                schema=df.schema.toNullable().jsonValue()
            )
            return self.store._scan(self.contents[name]._replace(folders=[folder]))

        return run_concurrently(self.store.spark, tables, write_table)

    def _appended(
        self, table: _TableMetadata, df: DataFrame
    ) -> tuple[DataFrame, Sequence[str], list[int]]:
        """Plan an append: return the rows to write, the retained folders and the new generations.

        Tiered compaction merges each full generation into one folder of the next, so ``n`` appends
        leave O(log n) folders and the table's initial rows are never rewritten.
        """
        generations = list(table.generations)
        generation = 0
        capacity = _MERGE_FANOUT - 1
        while generations[-capacity:] == [generation] * capacity:
            generations = generations[:-capacity]
            generation = generation + 1
        retained_count = len(table.folders) - generation * capacity
        trailing_folders = table.folders[retained_count if generation else -1 :]
        existing_df = self.store._scan(table._replace(folders=trailing_folders))
        df = (existing_df if generation else existing_df.limit(0)).unionByName(df, True)
        return df, table.folders[:retained_count], [*generations, generation]

    def read(self, name: str) -> DataFrame:
        """Read a table, including this draft's uncommitted changes."""
        return self.store._scan(self.contents[name])

    def drop(self, names: Iterable[str]) -> None:
        """Exclude the named tables from the next release."""
        for name in names:
            self.contents.pop(name, None)


def scan_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one table from an export or a store."""
    return Store(spark, source).read(name)


def read_tables(
    spark: SparkSession, source: str, names: Iterable[str] | None = None
) -> Tables:
    """Read the named tables from an export or a store, or all tables by default."""
    return Store(spark, source).tables(names)


def write_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    target: str,
    partition_by: Partitioning | None = None,
) -> Tables:
    """Replace the target's entire contents with these tables and return the written data."""
    with Store(spark, target).draft(start_empty=True) as draft:
        return draft.write(tables, partition_by=partition_by)
