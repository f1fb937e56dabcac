"""Tests for the output and error handling of the purge jobs."""

from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    collect_dicts,
    read_rows,
    tables_equal,
    table,
    collect_tuples,
    write_export,
)
from wardveil import catalog
from wardveil.errors import DataValidationError, MissingInputError, MissingSettingError
from wardveil.operators.checks import count_rows
from wardveil.plans.purging import cascade, erase, purge, queries, subset
from wardveil.sources.store import Store, read_tables, write_tables


def test_purge_preserves_schemas_and_is_idempotent(spark, small, tmp_path, target):
    purged_once = purge.purge_patient_data(spark, small, target)
    source_tables = read_tables(spark, small, [*catalog.ALL_TABLES, *purged_once])
    purged_twice = purge.purge_patient_data(spark, target, str(tmp_path / "again"))
    assert {name: df.dtypes for name, df in purged_once.items()} == {
        name: df.dtypes for name, df in source_tables.items()
    }
    assert tables_equal(purged_once["user_account"], source_tables["user_account"])
    assert all(
        tables_equal(purged_once[name], purged_twice[name]) for name in purged_once
    )


def test_preview_counts_match_purge_results(spark, export, target):
    preview = {
        row.table_name: row[1:]
        for row in queries.preview_purge(spark, export).collect()
    }
    purged_tables = purge.purge_patient_data(spark, export, target)
    assert purged_tables["erp_sale_header"].isEmpty()
    for name in catalog.ALL_TABLES:
        get_key, purged_df = itemgetter(*catalog.primary_key(name)), purged_tables[name]
        before = {get_key(row): row for row in read_rows(export, name)}
        after = {get_key(row): row for row in collect_dicts(purged_df)}
        num_unchanged = sum(row == before[key] for key, row in after.items())
        assert preview.pop(name) == (
            0,
            len(before) - len(after),
            len(after) - num_unchanged,
            num_unchanged,
        )
    assert not preview


def test_purge_retains_only_system_person_when_no_staff_exist(spark, tmp_path, target):
    person = {"addresses": [{"district": "North"}]}
    source = write_export(tmp_path / "source", person=[person, person])
    person_df = purge.purge_patient_data(spark, source, target, ["clinical"])["person"]
    retained_rows = collect_tuples(
        person_df, "person_id", "is_patient", "addresses.district"
    )
    assert retained_rows == [(1, False, ["North"])]


def test_purge_accepts_extra_categories_and_tables(spark, tmp_path, target):
    events = [
        {"db_name": "erp", "category": name} for name in ("product", "sale_order", None)
    ]
    source = write_export(
        tmp_path / "source",
        event_records=[*events, {"db_name": "lab", "category": "sale_order"}],
        res_partner=[{"partner_id": 7}],
        erp_line=[{"fact": "quant", "partner_id": 7}],
    )
    for name in ("sale_order_tax", "currency"):
        spark.range(2).write.parquet(f"{source}/{name}.parquet")
    extra_tables = ["sale_order_tax", "currency"]
    purged_tables = purge.purge_patient_data(
        spark, source, target, ["erp"], ["sale_order"], extra_tables
    )
    assert collect_tuples(purged_tables["event_records"], "event_id") == [(3,), (4,)]
    assert collect_tuples(purged_tables["erp_line"], "fact", "partner_id") == [
        ("quant", None)
    ]
    assert [purged_tables[name].count() for name in extra_tables] == [0, 2]


def test_in_place_lab_purge_leaves_other_databases_unchanged(spark, small, target):
    store = Store(spark, small).branch(target, catalog.ALL_TABLES)
    with store.draft() as draft:
        extra_tables = ["lab.note", "clinical.note", "sample", "lab.test"]
        draft.write(dict.fromkeys(extra_tables, spark.range(2)))
    before = count_rows(store.tables())
    purge.purge_patient_data(spark, target, target, ["lab"])
    after = count_rows(read_tables(spark, target))
    assert after.keys() == before.keys() and after["lab.note"] == after["sample"] == 0
    changed_tables = {name for name in before if after[name] != before[name]}
    assert changed_tables == {
        "lab_person",
        "lab.note",
        "sample",
        "event_records",
        "master_data",
    }


def test_truncate_listed_tables_is_scoped_to_database(spark, target):
    tables = dict.fromkeys(["lab.queue", "imaging.queue", "person"], spark.range(2))
    events_df = table(
        spark, "event_records", [{"db_name": name} for name in catalog.DATABASES]
    )
    write_tables(spark, tables | {"event_records": events_df}, target)
    store = Store(spark, target)
    tables_by_db = {
        "lab": ["queue", "queue", "person", "event_records"],
        "erp": ["event_records"],
    }
    assert cascade.truncate_listed_tables(store, tables_by_db) == ["lab.person"]
    expected_counts = {
        "lab.queue": 0,
        "imaging.queue": 2,
        "person": 2,
        "event_records": 1,
    }
    assert count_rows(store.tables()) == expected_counts
    with pytest.raises(MissingInputError, match="archive"):
        cascade.truncate_listed_tables(
            store, {"imaging": ["queue"], "archive": ["queue"]}
        )
    assert count_rows(read_tables(spark, target)) == expected_counts


def test_purge_publishes_nothing_when_rule_creates_orphans(
    spark, small, target, monkeypatch
):
    def purge_without_cascade(tables):
        return {**tables, "person": tables["person"].filter("is_provider")}

    monkeypatch.setattr(purge, "purge_clinical", purge_without_cascade)
    with pytest.raises(DataValidationError, match="encounter.patient_id"):
        purge.purge_patient_data(spark, small, target)
    assert not list(Path(target).rglob("*.parquet"))


def test_purge_reports_failed_database_and_succeeds_on_rerun(spark, tmp_path, target):
    source = write_export(tmp_path / "source", lab_person=[{"is_provider": True}])
    path = f"{source}/lab_person.parquet"
    original_table = pq.read_table(path)
    pq.write_table(original_table.drop_columns("is_provider"), path)
    with pytest.raises(purge.PurgeFailed) as exc_info:
        purge.purge_patient_data(spark, source, target)
    assert list(exc_info.value.errors) == ["lab"] and not Store(spark, target).names

    pq.write_table(original_table, path)
    assert purge.purge_patient_data(spark, source, target)["lab_person"].count() == 1


def test_purge_requires_target(spark, small):
    with pytest.raises(MissingSettingError, match="target"):
        purge.purge_patient_data(spark, small, "")


def test_erase_retains_staff_and_partners_with_identifier_in_use(
    spark, tmp_path, target
):
    source = write_export(
        tmp_path / "source",
        person=[{"voided": 1}, {"voided": 1}, {"voided": 1, "is_provider": True}, {}],
        patient_identifier=[
            {"patient_id": patient_id, "identifier": identifier}
            for patient_id, identifier in [(2, "own"), (2, "shared"), (4, "shared")]
        ],
        res_partner=[
            {"partner_ref": identifier}
            for identifier in ("own", "own", "shared", "own")
        ],
        user_account=[{"account_kind": "erp_user", "partner_id": 4}],
        erp_line=[
            {"fact": "sale", "partner_id": partner_id} for partner_id in (2, 3, None)
        ],
    )
    output_tables = erase.erase_voided_patients(spark, source, target)
    assert collect_tuples(output_tables[erase.ERASED]) == [
        ("erp_line", 1),
        ("patient_identifier", 1),
        ("patient_identifier", 2),
        ("person", 2),
        ("res_partner", 2),
    ]
    source_tables = read_tables(spark, source)
    assert tables_equal(
        output_tables["erp_line"], source_tables["erp_line"].filter("line_id > 1")
    )
    assert tables_equal(
        output_tables["person"], source_tables["person"].filter("person_id != 2")
    )
    assert erase.erase_voided_patients(spark, target, target)[erase.ERASED].isEmpty()


def test_subset_counts_shared_partner_per_person_but_writes_it_once(
    spark, tmp_path, target
):
    source = write_export(
        tmp_path / "source",
        person=[{"uuid": uuid} for uuid in ("c", "a", "B")],
        patient_identifier=[
            {"patient_id": patient_id, "identifier": "shared"}
            for patient_id in (1, 2, 2, 3)
        ],
        res_partner=[{"partner_ref": "shared"}, {"partner_ref": "other"}],
    )
    subset_tables = subset.extract_demo_subset(spark, source, target, one_in=2)
    counts_df = subset.count_records_per_person(subset_tables)
    actual = collect_tuples(counts_df, "person_id", "identifier_count", "partner_count")
    assert actual == [(2, 2, 1), (3, 1, 1)]
    assert subset_tables["res_partner"].count() == 1


def test_cascading_truncate_preserves_schemas_and_non_erp_accounts(
    spark, small, target
):
    store = Store(spark, small).branch(target)
    cascade.truncate_erp_tables(store, ["res_partner"])
    for name, source_df in read_tables(
        spark, small, catalog.TABLES_BY_DATABASE["erp"]
    ).items():
        assert tables_equal(store.read(name), source_df.limit(0))
    account_kinds_df = store.read("user_account").select("account_kind").distinct()
    assert collect_tuples(account_kinds_df) == [
        ("clinical_user",),
        ("lab_login",),
        ("lab_staff",),
    ]
