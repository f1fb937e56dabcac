"""Tests for loader output and idempotency. All uploaded lines are synthetic."""

from datetime import date
from functools import partial

import pytest

from tests.support import (
    TODAY,
    write_partitioned_export,
    tables_equal,
    table,
    collect_tuples,
    write_export,
)
from wardveil import catalog
from wardveil.operators.checks import check_unique, count_rows
from wardveil.plans.loading import concepts, encounters, links, patients, ranges, staff
from wardveil.plans.purging.purge import purge_patient_data
from wardveil.plans.restoring.snapshots import restore_snapshot, take_snapshot
from wardveil.sources.store import Store, scan_table

LOADERS = {
    "ranges": ranges.import_ranges,
    "concepts": concepts.insert_missing_attribute,
    "patients": partial(patients.import_patients, today=TODAY),
    "encounters": partial(encounters.import_encounters, today=TODAY),
    "staff": partial(staff.seed_database, today=TODAY, entities={"role": ["Nurse"]}),
    "links": partial(links.link_setup_rows, prefix_lengths={"KVR": 9}),
}


def upload(spark, file_kind, *lines, file="upload.csv"):
    rows = (
        {"file_name": file, "file_kind": file_kind, "line_text": line}
        for line in ("header", *lines)
    )
    return table(spark, "upload_line", rows)


def create_store(spark, tmp_path, **tables):
    return Store(spark, write_export(tmp_path / "store", **tables))


def collect_statuses(outcomes_df):
    return [
        status
        for *_, status in collect_tuples(outcomes_df, "file_name", "line_no", "status")
    ]


@pytest.mark.parametrize("name", LOADERS)
def test_load_preserves_existing_rows_and_is_idempotent(spark, small, target, name):
    store = Store(spark, small).branch(target, catalog.ALL_TABLES)
    uploads_df = scan_table(spark, small, "upload_line")
    counts_before = count_rows(store.tables())
    first_run_df = LOADERS[name](store, uploads_df)
    counts_after = count_rows(store.tables())
    assert all(
        counts_after[table_name] >= count for table_name, count in counts_before.items()
    )
    for loaded_table in (
        table_name
        for table_name, count in counts_before.items()
        if counts_after[table_name] > count
    ):
        assert check_unique(
            store.read(loaded_table), catalog.primary_key(loaded_table)
        ).isEmpty()

    database = "lab" if name == "ranges" else "clinical"
    assert all(
        catalog.belongs_to_database(database, new_table)
        for new_table in counts_after.keys() - counts_before.keys()
    )

    reopened_store = Store(spark, target)
    assert tables_equal(LOADERS[name](reopened_store, uploads_df), first_run_df)
    assert count_rows(reopened_store.tables()) == counts_after


LAB_SETUP = [
    {"entity": "external_reference", "uuid": "c1", "ref_id": 30},
    {"entity": "external_reference", "uuid": "c1", "ref_id": 20},
    {
        "entity": "result_limit",
        "row_id": 7,
        "ref_id": 20,
        "limits": {"min_age": 0, "low_valid": 1},
    },
]


def test_rejected_ranges_do_not_consume_ids(spark, tmp_path):
    store = create_store(spark, tmp_path, master_data=LAB_SETUP)
    lines = ("c1,female,,12", ",F", "c2,F", "c1,F,1e3", 'c1,"F', "c1,,,,,,,,", " c1 ")
    outcomes_df = ranges.import_ranges(
        store, upload(spark, "range", *lines), {"max_age": 150.0}
    )
    assert collect_statuses(outcomes_df) == [
        *("inserted", "blank_key", "unknown_key", "bad_value"),
        *("malformed", "malformed", "inserted"),
    ]
    assert collect_tuples(
        ranges.result_limits(store), "limit_id", *ranges.RANGE_KEY
    ) == [
        (7, 20, None, 0.0, None),
        (8, 20, "F", 0.0, 12.0),
        (9, 20, None, 0.0, 150.0),
    ]


def test_reloading_corrected_file_clears_quarantine_without_duplicates(spark, tmp_path):
    store = create_store(spark, tmp_path, master_data=LAB_SETUP)
    ranges.import_ranges(store, upload(spark, "range", "c1,F", "c1,M,one"))
    quarantine_df = store.read("range_quarantine")
    assert collect_tuples(quarantine_df, "status", "line_text") == [
        ("bad_value", "c1,M,one")
    ]
    outcomes_df = ranges.import_ranges(store, upload(spark, "range", "c1,F", "c1,M,1"))
    assert collect_tuples(outcomes_df, "line_no", "limit_id") == [(2, 8), (3, 9)]
    assert store.read("range_quarantine").isEmpty()


def test_lines_are_not_reloaded_when_line_numbers_change(spark, tmp_path):
    store = create_store(spark, tmp_path, master_data=LAB_SETUP)
    first_upload_df = upload(
        spark, "range", "c1,M,one", "c1,F", "c1,F", "c1,M", "c1,,9"
    )
    ranges.import_ranges(
        store, first_upload_df.union(upload(spark, "range", "c1,F", "c2", file="z.csv"))
    )
    outcomes_df = ranges.import_ranges(
        store, upload(spark, "range", "c1,F", "c1,F", "c1,M", "c1,F")
    )
    assert collect_tuples(outcomes_df, "file_name", "line_no", "limit_id") == [
        *(
            ("upload.csv", *pair)
            for pair in [(2, 8), (3, 9), (4, 10), (5, 13), (None, 11)]
        ),
        *(("z.csv", 2, 12), ("z.csv", 3, None)),
    ]
    assert ranges.result_limits(store).count() == 7


def test_encounters_load_into_partitioned_table(spark, small, tmp_path):
    source = write_partitioned_export(
        spark, small, tmp_path / "source", encounter="encounter_type"
    )
    store = Store(spark, source)
    initial_count = store.read("encounter").count()
    outcomes_df = encounters.import_encounters(store, store.read("upload_line"), TODAY)
    inserted_count = outcomes_df.filter("status = 'inserted'").count()
    assert (
        store.read("encounter").filter("encounter_type != ''").count()
        == initial_count + inserted_count
        > initial_count
    )


def test_upsert_replaces_range_preserves_id_and_is_idempotent(spark, tmp_path):
    store = create_store(spark, tmp_path, master_data=LAB_SETUP)
    upload_df = upload(spark, "range", "c1,,,,5,6,7", "c1,,-0.0,,8", "c1,m", "c2")
    assert collect_tuples(ranges.upsert_ranges(store, upload_df), "action") == [
        ("inserted",),
        ("updated",),
    ]
    first_run_df = ranges.result_limits(store)
    assert collect_tuples(first_run_df, "limit_id", "low_normal", "low_valid") == [
        (7, 8.0, None),
        (8, None, None),
    ]
    ranges.upsert_ranges(store, upload_df)
    assert tables_equal(ranges.result_limits(store), first_run_df)
    assert collect_tuples(store.read(ranges.MERGE_QUARANTINE), "line_text") == [("c2",)]


def test_concept_attribute_is_inserted_once_and_existing_false_is_preserved(
    spark, tmp_path
):
    not_saleable = {
        "entity": "concept_attribute",
        "entry_name": "saleable",
        "entry_value": "false",
    }
    concept_rows = [
        {"entity": "concept", "uuid": "A"},
        {"entity": "concept", "uuid": "b"},
    ]
    store = create_store(
        spark, tmp_path, master_data=[*concept_rows, not_saleable | {"uuid": "B"}]
    )
    concepts.insert_missing_attribute(
        store, upload(spark, "concept", '"a", x"', "A", "b", "", "z")
    )
    outcomes_df = concepts.insert_missing_attribute(
        store, upload(spark, "concept", "a", file="z.csv")
    )
    assert (
        collect_statuses(outcomes_df)
        == "added repeated exists blank_key unknown_key exists".split()
    )
    attributes_df = catalog.entries(store.read("master_data"), "concept_attribute")
    actual = collect_tuples(attributes_df, "row_id", "uuid", "entry_value")
    assert actual == [(3, "B", "false"), (4, "a", "true")]


def test_patient_import_creates_records_linked_by_person_id(spark, tmp_path):
    store = create_store(
        spark,
        tmp_path,
        person=[{"person_id": 2**40}],
        patient_identifier=[{"patient_id": 2**40, "identifier": "known "}],
    )
    lines = (
        "N1,A,,B,f,old",
        'N1, Ána ,,"Bé, Jr.",female,999,North',
        "n1,,,,,1",
        "KNOWN,,,,,1",
    )
    outcomes_df = patients.import_patients(
        store, upload(spark, "patient", *lines), TODAY
    )
    assert collect_statuses(outcomes_df) == [
        "bad_value",
        "inserted",
        "duplicate",
        "duplicate",
    ]
    identifiers_df = store.read("patient_identifier").withColumnRenamed(
        "patient_id", "person_id"
    )
    person_names_df = store.read("person").join(store.read("person_name"), "person_id")
    joined_df = person_names_df.join(identifiers_df, "person_id")
    assert collect_tuples(
        joined_df, "person_id", "identifier", "given_name", "middle_name", "family_name"
    ) == [(2**40 + 1, "N1", "Ána", None, "Bé, Jr.")]
    assert collect_tuples(
        joined_df, "gender", "birthdate", "birthdate_estimated", "addresses.district"
    ) == [("F", date(1023, 9, 15), 1, ["North"])]


def test_resuming_after_patient_load_does_not_duplicate_patients(spark, tmp_path):
    ward = {"entity": "location", "row_id": 4, "entry_name": "WARD"}
    store = create_store(spark, tmp_path, master_data=[ward])
    patients_df = upload(spark, "patient", "N1,,,,,30")
    lines = (f"{identifier},2022-01-01 10:00:00,Visit" for identifier in ("n1", "N2"))
    encounters_df = upload(spark, "encounter", *lines)
    patients.import_patients(store, patients_df, TODAY)
    outcomes_df = encounters.import_patients_then_encounters(
        store, patients_df, encounters_df, TODAY, "Ward"
    )
    assert collect_statuses(outcomes_df) == ["inserted", "unknown_patient"]
    assert store.read("person").count() == 1
    assert collect_tuples(store.read("encounter"), "patient_id", "location_id") == [
        (1, 4)
    ]

    late_patients_df = upload(spark, "patient", "N2,,,,,30", file="late.csv")
    outcomes_df = encounters.import_patients_then_encounters(
        store, late_patients_df, encounters_df, TODAY, "Ward"
    )
    assert collect_tuples(outcomes_df, "encounter_id", "patient_id") == [(1, 1), (2, 2)]


def test_staff_records_reference_new_person_id(spark, tmp_path):
    store = create_store(
        spark,
        tmp_path,
        person=[{"person_id": 10}],
        master_data=[{"entity": "role", "row_id": 5, "entry_name": "NURSE"}],
    )
    entities = {"role": ["Nurse", "Doctor", "Doctor"], "visit_type": ["OPD", "IPD"]}
    staff.seed_database(store, upload(spark, "staff", "ana,Ana,Bé,F"), TODAY, entities)
    for table_name in ("person_name", "provider", "user_account"):
        assert collect_tuples(store.read(table_name), "person_id", "creator") == [
            (11, 1)
        ]
    assert collect_tuples(store.read("person").filter("is_provider"), "person_id") == [
        (11,)
    ]
    inserted_df = (
        store.read("master_data").filter("uuid IS NOT NULL").dropDuplicates(["uuid"])
    )
    assert collect_tuples(inserted_df, "entity", "row_id", "entry_name") == [
        ("role", 6, "Doctor"),
        ("visit_type", 1, "OPD"),
        ("visit_type", 2, "IPD"),
    ]


def test_links_are_deduplicated_across_name_and_uuid_references(spark, tmp_path):
    master_rows = [
        {"entity": "location", "row_id": 3, "entry_name": "Theatre", "uuid": "U3"},
        {"entity": "location_tag", "row_id": 8, "entry_name": "Login"},
        {"entity": "id_prefix", "entry_name": "NEW", "entry_value": "14"},
    ]
    store = create_store(spark, tmp_path, master_data=master_rows)
    links.link_setup_rows(
        store, upload(spark, "link", "location_tag,theatre,LOGIN"), {"NEW": 9}
    )
    second_upload_df = upload(
        spark, "link", "location_tag,u3,login", "Location_Tag,u3,login", file="z.csv"
    )
    assert collect_statuses(links.link_setup_rows(store, second_upload_df)) == [
        "linked",
        "duplicate",
        "malformed",
    ]
    assert collect_tuples(
        store.read("location_tag"), "location_id", "location_tag_id"
    ) == [(3, 8)]
    prefixes_df = catalog.entries(store.read("master_data"), "id_prefix")
    assert collect_tuples(prefixes_df, "entry_value") == [("9",)]


def test_restore_resets_load_history_only_for_restored_database(spark, tmp_path):
    store = create_store(spark, tmp_path, master_data=LAB_SETUP).branch(
        f"{tmp_path}/branch"
    )
    snapshot = f"{tmp_path}/snapshot"
    take_snapshot(spark, store.tables(catalog.get_tables(["clinical"])), snapshot)
    patients_df = upload(spark, "patient", "N1,,,,,30")
    patients.import_patients(store, patients_df, TODAY)
    ranges.import_ranges(store, upload(spark, "range", "c1"))

    restore_snapshot(spark, snapshot, store.location.path, "clinical")
    restored_store = Store(spark, store.location.path)
    assert (
        restored_store.read("person").isEmpty()
        and restored_store.read("range_accepted").count() == 1
    )
    patients.import_patients(restored_store, patients_df, TODAY)
    assert restored_store.read("person").count() == 1
