"""Helpers for building small tables and for comparing results."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardveil import catalog

TODAY = date(2022, 9, 15)
NOON = datetime(2022, 9, 1, 12)

# Dummy secret, used only in tests.
SECRET = "a secret for tests"

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Defaults for non-nullable columns, so tests only need to specify the relevant fields.
_DEFAULT_VALUES = {
    "person": {
        "birthdate_estimated": 0,
        "date_created": NOON,
        "is_patient": True,
        "is_provider": False,
        "voided": 0,
    },
    "person_name": {"preferred": 1, "voided": 0},
    "patient_identifier": {
        "creator": 1,
        "date_created": NOON,
        "identifier_type": 1,
        "preferred": 1,
        "voided": 0,
    },
    "encounter": {
        "date_created": NOON,
        "encounter_datetime": NOON,
        "encounter_type": "Visit",
    },
    "lab_person": {"is_provider": False},
    "res_partner": {"partner_name": "Someone"},
    "event_records": {"event_time": NOON},
    "erp_document": {"doc_date": NOON},
    "master_data": {"db_name": "clinical"},
}


def _to_arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def _fill_defaults(name: str, rows: Iterable[Mapping]) -> Iterator[dict]:
    for row_number, row in enumerate(rows, start=1):
        record = {
            catalog.ROW_IDS.get(name, "line_no"): row_number,
            **_DEFAULT_VALUES.get(name, {}),
            **row,
        }
        if name == "person":
            record.setdefault("uuid", f"uuid-{record['person_id']}")
        yield record


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _to_arrow_table(schema, (dict(zip(names, row)) for row in rows)), schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping] = ()) -> DataFrame:
    """Create a DataFrame for a catalog table. IDs start at 1; omitted columns get a default or null."""
    schema = catalog.SCHEMAS[name]
    return spark.createDataFrame(
        _to_arrow_table(schema, _fill_defaults(name, rows)), schema
    )


def write_export(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write a Parquet export with the given rows, leaving all other tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in catalog.SCHEMAS.items():
        arrow_table = _to_arrow_table(
            schema, _fill_defaults(name, tables.get(name, ()))
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def write_partitioned_export(
    spark: SparkSession, source: str, folder: Path, **partition_columns: str
) -> str:
    """Copy an export, partitioning the named tables by the given columns."""
    folder.mkdir()
    for name in catalog.SCHEMAS:
        source_path = f"{source}/{name}.parquet"
        target_path = f"{folder}/{name}.parquet"
        if name in partition_columns:
            spark.read.parquet(source_path).write.partitionBy(
                partition_columns[name]
            ).parquet(target_path)
        else:
            pq.write_table(pq.read_table(source_path), target_path)
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    """Read an exported table as a list of dicts without using Spark."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(rows: Iterable[dict], key: str) -> dict:
    """Index rows by a key column, asserting that its values are unique."""
    rows = list(rows)
    result = {row[key]: row for row in rows}
    assert len(result) == len(rows)
    return result


def _sort_key(row: tuple) -> list:
    return [
        (value is None, value if isinstance(value, int) else repr(value))
        for value in row
    ]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_sort_key)


def tables_equal(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether two DataFrames have the same column names, types and rows, including duplicates."""
    return left_df.dtypes == right_df.dtypes and Counter(
        map(repr, collect_dicts(left_df))
    ) == Counter(map(repr, collect_dicts(right_df)))


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against an export and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in catalog.SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
        return pa.table(connection.sql(sql))


def _normalize_rows(arrow_table: pa.Table) -> list[tuple]:
    def rounded_sort_key(row: tuple) -> list:
        return _sort_key(
            tuple(f"{v + 0.0:.6e}" if isinstance(v, float) else v for v in row)
        )

    rows = (
        tuple(
            float(value) if isinstance(value, Decimal) else value
            for value in row.values()
        )
        for row in arrow_table.to_pylist()
    )
    return sorted(rows, key=rounded_sort_key)


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return (
            math.isclose(ours, theirs, rel_tol=1e-9)
            or math.isnan(ours)
            and math.isnan(theirs)
        )
    return ours == theirs


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the DataFrame matches the SQL query's columns, types and rows, ignoring row order."""
    actual = result_df.toArrow()
    expected = run_sql(sql, folder)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _normalize_rows(actual), _normalize_rows(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each Spark stage run in the block."""
    sc = spark.sparkContext
    tag = uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc._jsc.sc().statusTracker()
    store = sc._jsc.sc().statusStore()
    for job_id in tracker.getJobIdsForTag(tag):
        attempts = map(
            store.lastStageAttempt, tracker.getJobInfo(job_id).get().stageIds()
        )
        stages += [stage for stage in attempts if stage.numCompleteTasks()]


def find_connected_components(edges: Iterable[tuple]) -> list[set]:
    """Find connected components using union-find."""
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for src, dst in edges:
        parent[find_root(src)] = find_root(dst)
    components = defaultdict(set)
    for node in parent:
        components[find_root(node)].add(node)
    return list(components.values())
