"""Tests for table stores, scratch storage and CSV I/O."""

import gzip
import itertools
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import create_df, tables_equal, settings, collect_tuples
from wardveil.errors import (
    ConcurrentPublishError,
    MissingInputError,
    MissingSettingError,
)
from wardveil.sources import csv_files
from wardveil.sources.scratch import Scratch, get_shared_dir
from wardveil.sources.store import Store, scan_table, write_tables


def list_files(directory):
    return {path for path in Path(directory).rglob("*") if path.is_file()}


def test_draft_changes_are_not_visible_until_published(spark, target):
    write_tables(spark, {"a": spark.range(1), "b": spark.range(1)}, target)
    with Store(spark, target).draft() as draft:
        draft.write({"a": spark.range(2)})
        draft.drop(["b"])
        draft.notes["progress"] = 7
        assert scan_table(spark, target, "a").count() == 1
    store = Store(spark, target)
    assert (store.names, store.notes, store.read("a").count()) == (
        ["a"],
        {"progress": 7},
        2,
    )


def test_failed_write_leaves_store_unchanged(spark, target):
    write_tables(spark, {"a": spark.range(1)}, target)
    files_before = list_files(target)
    with pytest.raises(Exception, match="on purpose"):
        failing_df = spark.range(1).selectExpr(
            "cast(raise_error('on purpose') as int) as id"
        )
        write_tables(spark, {"a": spark.range(5), "b": failing_df}, target)
    assert list_files(target) == files_before


def test_only_first_concurrent_writer_to_finish_publishes(spark, target):
    with pytest.raises(ConcurrentPublishError), Store(
        spark, target
    ).draft() as stale_draft:
        stale_draft.write({"a": spark.range(5)})
        write_tables(spark, {"a": spark.range(1)}, target)
    assert scan_table(spark, target, "a").count() == 1
    assert Store(spark, target).superseded() == []


def test_append_merges_schemas_without_rewriting_files(spark, target):
    write_tables(
        spark, {"t": create_df(spark, "id int, old string", [(1, "a")])}, target
    )
    files_before = list_files(target)
    with Store(spark, target).draft() as draft:
        draft.write(
            {"t": create_df(spark, "new string, id int", [("b", 2)])}, append=["t"]
        )
    assert collect_tuples(scan_table(spark, target, "t")) == [
        (1, "a", None),
        (2, None, "b"),
    ]
    assert files_before < list_files(target) and Store(spark, target).superseded() == []


def test_append_and_overwrite_preserve_rows_and_partitioning(spark, target):
    existing_df = create_df(spark, "id int, kind string", [(1, "a"), (2, None)])
    existing_df.write.partitionBy("kind").parquet(f"{target}/t.parquet")
    new_rows = [("a", 3), ("", 4), ("007", 5), ("x/y=z", 6)]
    for rows in (new_rows, []):
        with Store(spark, target).draft() as draft:
            draft.write(
                {"t": create_df(spark, "kind string, id int", rows)}, append=["t"]
            )
    store = Store(spark, target)
    expected = collect_tuples(existing_df) + [row[::-1] for row in new_rows]
    assert collect_tuples(store.read("t")) == expected
    with store.draft() as draft:
        draft.write(store.tables())
    assert collect_tuples(store.read("t")) == expected
    assert all("/kind=" in file for file in store.read("t").inputFiles())


def test_repeated_appends_are_compacted_without_rewriting_base_files(
    spark, target, monkeypatch
):
    monkeypatch.setattr("wardveil.sources.store._MERGE_FANOUT", 3)
    base_files = write_tables(spark, {"t": spark.range(1)}, target)["t"].inputFiles()
    for row_id in range(1, 14):
        with Store(spark, target).draft() as draft:
            draft.write(
                {"t": spark.range(row_id, row_id + 1, numPartitions=1)}, append=["t"]
            )
    df = scan_table(spark, target, "t")
    assert collect_tuples(df) == [(n,) for n in range(14)] and set(base_files) < set(
        df.inputFiles()
    )
    assert len({Path(file).parent for file in df.inputFiles()}) == 4


def test_superseded_tables_are_listed_but_not_deleted(spark, target):
    write_tables(spark, {"t": spark.range(1)}, target)
    write_tables(spark, {"t": spark.range(2)}, target)
    (superseded_path,) = Store(spark, target).superseded()
    assert spark.read.parquet(superseded_path).count() == 1


def test_branch_is_zero_copy_and_leaves_source_unchanged(spark, tmp_path, target):
    source = tmp_path / "export with spaces"
    spark.range(3).write.parquet(f"{source}/t.parquet")
    files_before = list_files(source)
    branch = Store(spark, str(source)).branch(target)
    assert not list(Path(target).rglob("*.parquet"))
    with branch.draft() as draft:
        draft.write({"t": spark.range(3, 5)}, append=["t"])
    assert collect_tuples(scan_table(spark, target, "t")) == [(n,) for n in range(5)]
    assert list_files(source) == files_before


def test_missing_table_error_includes_table_name(spark, target):
    with pytest.raises(MissingInputError, match="nothing_here"):
        scan_table(spark, target, "nothing_here")


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        materialized_df = scratch.keep(spark.range(4))
        path = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert materialized_df.count() == 4 and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.parent.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(MissingSettingError):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_csv_round_trip_preserves_edge_case_strings(spark, target):
    alphabet = ["a", ",", '"', "\\", " ", "\n", "\r", "\t", "é", "#"]
    texts = [
        "".join(chars)
        for n in range(4)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    rows = [
        (text, n, date(1500, 1, 1), text)
        for n, text in enumerate([*texts, "x" * 100_000])
    ]
    df = create_df(
        spark, "first string, n bigint, day date, last string", [*rows, (None,) * 4]
    )
    csv_files.export_csv(df, target)
    assert tables_equal(csv_files.load_typed_csv(spark, target, df.schema), df)


def test_csv_export_writes_null_as_unquoted_marker(spark, target):
    df = create_df(spark, "a string, b string, c string", [(None, "", "\\N")]).coalesce(
        1
    )
    csv_files.export_csv(df, target)
    assert next(Path(target).glob("part-*")).read_bytes() == b'\\N,"","\\N"\n'
    assert collect_tuples(csv_files.load_typed_csv(spark, target, df.schema)) == [
        (None, "", None)
    ]


# These malformed records are synthetic test data.
@pytest.mark.parametrize("record", ['"x","a"', '"1"', '"1","a","b"', '"1","a"b"'])
def test_load_typed_csv_rejects_malformed_record(spark, tmp_path, record):
    (tmp_path / "rows.csv").write_text(f'"1","a"\n{record}\n')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        csv_files.load_typed_csv(spark, str(tmp_path), "n int, text string").collect()


@pytest.mark.parametrize("block_size", ["97b", "128m"])
def test_line_numbers_are_independent_of_input_splits(
    spark, scratch, tmp_path, block_size
):
    files = {
        "a b+c%20é.csv": [f"línea {n}" if n % 5 else "" for n in range(1, 200)],
        "same.csv": ["x"] * 40 + ["y" * 500, "last"],
        "header only.csv": ["header"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_size}):
        actual = csv_files.read_numbered_lines(spark, str(tmp_path), scratch).collect()
    expected = [
        (name, n, text) for name in files for n, text in enumerate(files[name], start=1)
    ]
    assert sorted(actual) == sorted(expected)


def test_all_data_files_are_read_and_identified_by_relative_path(
    spark, scratch, tmp_path
):
    upload_dir = tmp_path / "up loads"
    names = (
        "a.csv _late.csv .x.csv _k=v.csv site=a/p.csv site=b/p.csv _old/p.csv".split()
    )
    for name in [*names, "_SUCCESS", ".gone.csv.crc", "_temporary/0/part-0"]:
        (upload_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (upload_dir / name).write_text(f"header\n{name}\n")
    records_df = csv_files.read_numbered_csv(spark, str(upload_dir), scratch)
    assert collect_tuples(records_df) == [(name, 2, [name]) for name in sorted(names)]
    for name in names[:2]:
        single_file_df = csv_files.read_numbered_csv(
            spark, str(upload_dir / name), scratch
        )
        assert collect_tuples(single_file_df) == [(name, 2, [name])]


def test_hidden_files_are_copied_on_executors(spark, scratch, tmp_path, monkeypatch):
    monkeypatch.setattr(
        csv_files.Location, "copy_to", lambda *_: pytest.fail("not in a task")
    )
    (tmp_path / "_a b+c%20é#.csv").write_text("header\nplain\n")
    (tmp_path / ".packed.csv.gz").write_bytes(gzip.compress(b"header\npacked\n"))
    records_df = csv_files.read_numbered_csv(spark, str(tmp_path), scratch)
    assert collect_tuples(records_df) == [
        (".packed.csv.gz", 2, ["packed"]),
        ("_a b+c%20é#.csv", 2, ["plain"]),
    ]


def test_hidden_files_are_read_from_hadoop_only_filesystem(spark, scratch, tmp_path):
    (tmp_path / "_late.csv").write_text("header\nlate\n")
    mount_key = "fs.viewfs.mounttable.uploads.link./in"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    records_df = csv_files.read_numbered_csv(spark, "viewfs://uploads/in", scratch)
    assert collect_tuples(records_df) == [("_late.csv", 2, ["late"])]


def test_unclosed_quote_does_not_affect_other_lines(spark, scratch, tmp_path):
    # The malformed file is synthetic test data.
    (tmp_path / "f.csv").write_bytes(b'head\r\n"open,1\r\n\r\n" a ","b,""c"""\r\n')
    records_df = csv_files.read_numbered_csv(spark, str(tmp_path), scratch)
    assert collect_tuples(records_df, "row_no", "fields") == [
        (2, None),
        (3, [""]),
        (4, [" a ", 'b,"c"']),
    ]


def test_read_numbered_csv_rejects_missing_directory(spark, scratch, target):
    with pytest.raises(MissingInputError):
        csv_files.read_numbered_csv(spark, target, scratch)
