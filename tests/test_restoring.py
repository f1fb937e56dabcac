"""Tests that snapshots, restores and copies through SQL databases preserve every value."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_df,
    tables_equal,
    stages_run,
    table,
    collect_tuples,
    write_export,
)
from wardveil import catalog
from wardveil.errors import DataValidationError, MissingInputError, UnsafeTargetError
from wardveil.plans.purging.purge import purge_patient_data
from wardveil.plans.restoring.snapshots import restore_snapshot, take_snapshot
from wardveil.sources.store import Store, read_tables, write_tables


@pytest.fixture
def snapshot(tmp_path):
    return str(tmp_path / "snapshot")


def test_restore_replaces_all_existing_tables(spark, small, snapshot, target):
    tables = read_tables(spark, small, catalog.ALL_TABLES)
    take_snapshot(spark, tables, snapshot)
    write_tables(spark, {"person": spark.range(3), "left_over": spark.range(3)}, target)
    for _ in range(2):
        restore_snapshot(spark, snapshot, target)
    restored_tables = read_tables(spark, target)
    assert restored_tables.keys() == tables.keys()
    assert all(tables_equal(restored_tables[name], df) for name, df in tables.items())


def test_single_database_restore_leaves_other_databases_unchanged(
    spark, snapshot, target
):
    def build_tables(label):
        events = [{"db_name": name, "payload": label} for name in catalog.DATABASES]
        return {
            "event_records": table(spark, "event_records", events),
            "person": table(spark, "person", [{"gender": label}]),
            "res_partner": table(spark, "res_partner", [{"city": label}]),
        }

    take_snapshot(spark, build_tables("saved"), snapshot)
    write_tables(
        spark, build_tables("current") | {"erp_line": table(spark, "erp_line")}, target
    )
    restore_snapshot(spark, snapshot, target, "erp")
    restored_tables = read_tables(spark, target)
    assert "erp_line" not in restored_tables
    assert collect_tuples(restored_tables["person"], "gender") == [("current",)]
    assert collect_tuples(restored_tables["res_partner"], "city") == [("saved",)]
    payload_by_db = dict(
        collect_tuples(restored_tables["event_records"], "db_name", "payload")
    )
    assert payload_by_db == {"clinical": "current", "lab": "current", "erp": "saved"}
    with pytest.raises(MissingInputError):
        restore_snapshot(spark, snapshot, target, "lab")
    erp_tables = restore_snapshot(spark, snapshot, f"{target}-new", "erp")
    assert collect_tuples(erp_tables["event_records"], "db_name") == [("erp",)]


def test_restore_replaces_all_tables_of_any_named_database(spark, snapshot, target):
    names = ["imaging.study", "archive.study", "lab.study"]
    take_snapshot(spark, dict.fromkeys(names, spark.range(1)), snapshot)
    stale_tables = dict.fromkeys([*names, "imaging.old", "archive.old"], spark.range(2))
    write_tables(spark, stale_tables, target)
    with pytest.raises(MissingInputError, match="billing"):
        restore_snapshot(spark, snapshot, target, "imaging", "billing")
    restore_snapshot(spark, snapshot, target, "imaging", "lab")
    row_counts = {name: df.count() for name, df in read_tables(spark, target).items()}
    assert row_counts == {
        "imaging.study": 1,
        "lab.study": 1,
        "archive.study": 2,
        "archive.old": 2,
    }


def test_plain_export_is_rejected_as_target_to_avoid_leftover_files(
    spark, snapshot, tmp_path
):
    export_dir = write_export(tmp_path / "export", person=[{}] * 3)
    take_snapshot(spark, {"person": table(spark, "person", [{}])}, snapshot)
    with pytest.raises(UnsafeTargetError, match="person.parquet"):
        restore_snapshot(spark, snapshot, export_dir)
    with pytest.raises(UnsafeTargetError):
        purge_patient_data(spark, export_dir, export_dir)
    assert Store(spark, export_dir).release == 0


def test_restore_rejects_incomplete_snapshot_before_writing_target(
    spark, snapshot, target
):
    with pytest.raises(MissingInputError):
        restore_snapshot(spark, snapshot, target)
    take_snapshot(spark, {"numbers": spark.range(0, 10, numPartitions=2)}, snapshot)
    part_file = next(Path(snapshot).rglob("part-*.parquet"))
    part_file.unlink()
    with pytest.raises(DataValidationError, match="numbers"):
        restore_snapshot(spark, snapshot, target)
    shutil.rmtree(part_file.parent)
    with pytest.raises(MissingInputError, match="numbers"):
        restore_snapshot(spark, snapshot, target)
    assert not Path(target).exists()


def test_snapshot_counts_unpartitioned_tables_without_extra_stages(spark, snapshot):
    tables = {"numbers": spark.range(10), "others": spark.range(3)}
    with stages_run(spark) as stages:
        take_snapshot(spark, tables, snapshot)
    assert len(stages) == len(tables)
    assert Store(spark, snapshot).notes["row_counts"] == {"numbers": 10, "others": 3}


def test_round_trip_scans_rows_only_to_snapshot_validate_and_restore(
    spark, snapshot, target
):
    with stages_run(spark) as stages:
        take_snapshot(
            spark, {"numbers": spark.range(70), "others": spark.range(30)}, snapshot
        )
        restore_snapshot(spark, snapshot, target)
    assert sum(stage.inputRecords() for stage in stages) == 3 * 100


def test_empty_tables_nulls_and_duplicates_are_counted_and_restored(
    spark, snapshot, target
):
    edge_case_df = create_df(
        spark, "kind string, id int", [("a", 1), ("a", 1), ("", 2), (None, None)]
    )
    tables = {
        "plain": edge_case_df,
        "split": edge_case_df,
        "grouped": edge_case_df.distinct().orderBy("id"),
        "empty": edge_case_df.limit(0),
        "filtered": edge_case_df.distinct().filter("id > 2"),
        "empty_split": edge_case_df.limit(0),
        "untyped": edge_case_df.withColumn("unknown", F.lit(None)),
    }
    take_snapshot(spark, tables, snapshot, {"split": ["kind"], "empty_split": ["kind"]})
    expected_counts = {name: df.count() for name, df in tables.items()}
    assert Store(spark, snapshot).notes["row_counts"] == expected_counts
    restored_tables = restore_snapshot(spark, snapshot, target)
    assert all(tables_equal(restored_tables[name], df) for name, df in tables.items())
