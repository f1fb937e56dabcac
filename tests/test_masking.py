"""Tests for randomized masks and masking jobs against pure-Python reference implementations."""

import json
import re
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tests.support import (
    TODAY,
    collect_dicts,
    collect_by_key,
    read_rows,
    table,
    collect_tuples,
    write_export,
)
from wardveil import catalog
from wardveil.errors import DataValidationError
from wardveil.plans.audits.privacy import TYPED_LISTS
from wardveil.plans.masking import (
    note_names,
    queries,
    refresh,
    release,
)
from wardveil.sources.store import Store, scan_table

HOME_ADDRESS = {
    "address1": "1 Real Street",
    "district": "North",
    "latitude": "1.5",
    "preferred": 1,
}


def max_shift_days(birthdate):
    age_days = (TODAY - birthdate).days
    return 182 if age_days > 5475 else 91 if age_days >= 1825 else 30


def is_shifted_back(before, after, max_days):
    if before is None:
        return after is None
    return before - after in {timedelta(days) for days in range(max_days + 1)}


def read_name_pool(export):
    rows = read_rows(export, "person_name")
    names = (row[column] for row in rows for column in catalog.NAME_COLUMNS)
    return {name.strip(" ") for name in names if name} - {""}


def read_id_prefixes(export):
    rows = read_rows(export, "master_data")
    return {row["entry_name"] for row in rows if row["entity"] == "id_prefix"} - {None}


def read_named_person_ids(export):
    names = read_rows(export, "person_name")
    return {
        name["person_id"]
        for name in names
        if (name["preferred"], name["voided"]) == (1, 0)
    }


def expected_links(export, has_address):
    """Map each lab person and ERP partner to the person_id that supplies its identity, or None."""
    identifiers = read_rows(export, "patient_identifier")
    identified_ids = read_named_person_ids(export) & {
        id_row["patient_id"] for id_row in identifiers
    }
    by_uuid = {
        person["uuid"]: person["person_id"]
        for person in read_rows(export, "person")
        if person["is_patient"]
        and person["person_id"] in identified_ids
        and has_address(person["addresses"] or [])
    }
    linkable_ids = set(by_uuid.values())
    by_identifier = {}
    for id_row in sorted(identifiers, key=lambda id_row: id_row["patient_id"]):
        if id_row["patient_id"] in linkable_ids:
            by_identifier.setdefault(id_row["identifier"], id_row["patient_id"])
    lab_rows = read_rows(export, "lab_person")
    erp_rows = read_rows(export, "res_partner")
    return {
        **{("lab", row["lab_person_id"]): by_uuid.get(row["uuid"]) for row in lab_rows},
        **{
            ("erp", row["partner_id"]): by_identifier.get(row["partner_ref"])
            for row in erp_rows
        },
    }


def write_single_patient_export(directory, **overrides):
    """Write an export with one synthetic patient who appears in all three databases."""
    mail_foreign_key = {
        "entity": "foreign_key",
        "db_name": "erp",
        "entry_value": "mail",
    }
    tables = {
        "person": [{"person_id": 5, "uuid": "u5", "addresses": [HOME_ADDRESS]}],
        "person_name": [{"person_id": 5, "given_name": "Realname"}],
        "patient_identifier": [
            {"patient_id": 5, "identifier": identifier}
            for identifier in ("OLD1", "OLD2")
        ],
        "lab_person": [
            {"uuid": "u5", "first_name": "Realname", "death_date": date(2020, 1, 1)}
        ],
        "res_partner": [
            {"partner_id": 9, "partner_ref": "OLD2", "partner_name": "Realname"}
        ],
        "master_data": [
            {"entity": "id_prefix", "entry_name": "NEW"},
            {"entity": "company", "db_name": "erp", "entry_name": "Real Trust"},
            mail_foreign_key | {"entry_name": "reply"},
            mail_foreign_key | {"entry_name": "res_partner"},
        ],
    }
    return write_export(directory, **(tables | overrides))


def decode_payload(payload):
    """Flatten a JSON payload to text. For invalid JSON, replace control escapes with spaces."""

    def flatten(value):
        is_nested = isinstance(value, (list, tuple))
        return " | ".join(map(flatten, value)) if is_nested else str(value)

    try:
        return flatten(json.loads(payload, object_pairs_hook=list, parse_float=str))
    except (TypeError, ValueError):
        return re.sub(r"\\[bfnrt]", " ", payload or "")


def values_at_path(row, path):
    column, _, selector = path.partition(".")
    values = [row[column]] if row else []
    if selector:
        type_field, value_field = TYPED_LISTS.get(column, (None, selector))
        entries = row[column] or []
        values = [
            e[value_field]
            for e in entries
            if selector == value_field or e[type_field].lower() == selector.lower()
        ]
    return {value for value in values if str(value or "").strip(" ")}


def test_redacts_names_only_from_patients_own_notes(spark, tmp_path, target):
    # The person records and notes are synthetic.
    note = {"value_text": "ÁNA b. Mari, Ana's; Marianne; Tío-Tom", "value_numeric": 1.5}
    source = write_export(
        tmp_path / "source",
        person=[
            {"attributes": [{"type_name": "PRIMARYRELATIVE", "attr_value": "Tom"}]}
        ],
        person_name=[{"person_id": 1, "given_name": "Ána-Mari", "middle_name": "B"}]
        * 2,
        encounter=[
            {"patient_id": patient_id, "obs": [{}, note]} for patient_id in (1, 2)
        ]
        + [{"patient_id": 1}],
    )
    Store(spark, source).branch(target)
    expected = read_rows(source, "encounter")
    expected[0]["obs"][1]["value_text"] = "*** b. ***, Ana's; Marianne; Tío-***"
    for expected_counts in ([(1, 2, 3)], []):
        redacted_tables = note_names.redact_notes(spark, target, target)
        assert (
            collect_dicts(redacted_tables["encounter"].orderBy("encounter_id"))
            == expected
        )
        assert collect_tuples(redacted_tables[note_names.REDACTIONS]) == expected_counts


def test_release_drops_ids_and_enforces_k_anonymity(
    spark, tmp_path, target, monkeypatch
):
    years = (1990, 1990, 1991, 1999, 2000)
    people = [{"gender": "F", "birthdate": date(year, 1, 1)} for year in years]
    source = write_export(tmp_path / "source", person=people)
    generalized_df = release.release_patients(spark, source, target, smallest_group=2)
    assert collect_tuples(generalized_df, "release_level") == [
        (0,),
        (0,),
        (1,),
        (1,),
        (4,),
    ]
    released_rows = collect_tuples(scan_table(spark, target, release.RELEASE))
    assert released_rows == [(level, "F", 1990, None, 2) for level in (0, 0, 1, 1)]
    monkeypatch.setattr(
        release, "generalize", lambda *_: generalized_df.filter("person_id > 1")
    )
    with pytest.raises(DataValidationError):
        release.release_patients(spark, source, target, smallest_group=2)
    assert Store(spark, target).release == 1


def shifted(value, offset):
    if isinstance(value, dict):
        return {key: shifted(item, offset) for key, item in value.items()}
    if isinstance(value, list):
        return [shifted(item, offset) for item in value]
    return value - offset if isinstance(value, datetime) else value


def test_sample_contains_100_distinct_patients(spark, export):
    people_by_id = collect_by_key(read_rows(export, "person"), "person_id")
    sample = collect_by_key(
        collect_dicts(queries.sample_patients(spark, export)), "person_id"
    )
    assert sorted(row["draw_no"] for row in sample.values()) == list(range(1, 101))
    assert all(people_by_id[person_id]["is_patient"] for person_id in sample)
    assert all(
        people_by_id[person_id]["birthdate"] == row["birthdate"]
        for person_id, row in sample.items()
    )
