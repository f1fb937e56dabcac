"""Tests that the models outperform simple baselines on held-out data without label leakage."""

import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from math import exp
from statistics import fmean

import pytest

from tests.support import (
    get_executed_plan,
    read_rows,
    settings,
    collect_tuples,
    write_export,
)
from wardveil.plans.models import queries
from wardveil.sources.scratch import Scratch

TRAINING_END = datetime(2022, 6, 18)


def name_key(given, family, birthdate):
    if None in (given, family, birthdate):
        return None
    return given.strip(" ").lower(), family.strip(" ").lower(), birthdate


def f1(predictions, labels):
    matches = {
        lab_id: person_id
        for lab_id, person_id in predictions.items()
        if lab_id in labels and person_id
    }
    return (
        2
        * sum(labels[lab_id] == person_id for lab_id, person_id in matches.items())
        / (len(matches) + len(labels))
    )


def test_matching_outperforms_exact_name_and_birthdate_baseline(spark, export):
    people = read_rows(export, "person")
    person_id_by_uuid = {person["uuid"]: person["person_id"] for person in people}
    birthdate_by_id = {person["person_id"]: person["birthdate"] for person in people}
    patients = [
        row
        for row in read_rows(export, "lab_person")
        if row["lab_patient_id"] is not None
    ]
    links = {
        row["lab_person_id"]: person_id_by_uuid.get(row["uuid"]) for row in patients
    }
    held_out = {
        lab_id: person_id
        for lab_id, person_id in links.items()
        if person_id and lab_id % 5 == 0
    }

    person_ids_by_key = defaultdict(set)
    for name in read_rows(export, "person_name"):
        if key := name_key(
            name["given_name"],
            name["family_name"],
            birthdate_by_id.get(name["person_id"]),
        ):
            person_ids_by_key[key].add(name["person_id"])
    baseline = {}
    for row in patients:
        candidates = person_ids_by_key[
            name_key(row["first_name"], row["last_name"], row["birth_date"])
        ]
        baseline[row["lab_person_id"]] = (
            min(candidates) if len(candidates) == 1 else None
        )

    rows = queries.match_lab_patients(spark, export).collect()
    expected = [
        (lab_id, bool(person_id))
        for lab_id, person_id in links.items()
        if lab_id in held_out or not person_id
    ]
    assert sorted(row[:2] for row in rows) == sorted(expected)
    assert all(
        row.score is None if row.person_id is None else 0.5 < row.score <= 1
        for row in rows
    )
    predictions = {row.lab_person_id: row.person_id for row in rows}
    assert f1(predictions, held_out) > f1(baseline, held_out) + 0.05


def test_matching_works_without_labels_and_leaves_ambiguous_records_unmatched(
    spark, tmp_path
):
    # All person records are synthetic.
    birthdate = date(1990, 3, 4)
    names = [("Mirela", "Okonta"), ("Twin", "Same"), ("Twin", "Same")]
    lab_names = [(" OKONTA", "Mierla"), ("Twin", "Same"), (None, None)]
    source = write_export(
        tmp_path,
        person=[{"birthdate": birthdate}] * 3,
        person_name=[
            {"person_id": person_id, "given_name": given, "family_name": family}
            for person_id, (given, family) in enumerate(names, start=1)
        ],
        lab_person=[
            {
                "lab_patient_id": 1,
                "first_name": first,
                "last_name": last,
                "birth_date": birthdate,
            }
            for first, last in lab_names
        ],
    )
    actual = collect_tuples(
        queries.match_lab_patients(spark, source), "lab_person_id", "person_id"
    )
    assert actual == [(1, 1), (2, None), (3, None)]


def test_matching_handles_shared_blocking_keys_and_secondary_addresses(spark, tmp_path):
    # All person records are synthetic.
    birthdate = date(1990, 3, 4)
    relatives = ("Zed", "Mirela", "Yara")
    names = [(given, "Okonta") for given in relatives] + [("Ina", "Belu")] * 3
    address_lists = [
        [{"address2": "Old Town"}, {"address2": town}]
        for town in ("Ash", "Birch", "Cedar")
    ]
    birch_address = {"address_lines": [{"level_name": "level2", "line_value": "Birch"}]}
    source = write_export(
        tmp_path,
        person=[{"birthdate": birthdate}] * 3
        + [{"addresses": addresses} for addresses in address_lists],
        person_name=[
            {"person_id": person_id, "given_name": given, "family_name": family}
            for person_id, (given, family) in enumerate(names, start=1)
        ],
        lab_person=[
            {"lab_patient_id": 1, "first_name": "Mirelo", "last_name": "Okonta"}
            | {"birth_date": birthdate},
            {"lab_patient_id": 2, "first_name": "Ina", "last_name": "Belu"}
            | birch_address,
        ],
    )
    actual = collect_tuples(
        queries.match_lab_patients(spark, source), "lab_person_id", "person_id"
    )
    assert actual == [(1, 2), (2, 5)]


def propose_same_name_match(spark, directory, birthdates, lab_birthdate):
    # All person records are synthetic.
    name = {"given_name": "Ina", "family_name": "Belu"}
    patient = {
        "lab_patient_id": 1,
        "first_name": "Ina",
        "last_name": "Belu",
        "gender": "F",
    }
    source = write_export(
        directory,
        person=[{"birthdate": birthdate, "gender": "F"} for birthdate in birthdates],
        person_name=[name | {"person_id": i + 1} for i in range(len(birthdates))],
        lab_person=[patient | {"birth_date": lab_birthdate}],
    )
    [prediction] = collect_tuples(
        queries.match_lab_patients(spark, source), "person_id", "score"
    )
    return prediction


def test_approximate_birthdate_disambiguates_same_name_candidates(spark, tmp_path):
    birthdates = [date(1990, 1, 10), date(1990, 6, 15), date(1990, 11, 20)]
    actual = propose_same_name_match(spark, tmp_path, birthdates, date(1990, 6, 17))
    assert actual == (2, pytest.approx(exp(0.5) / (1 + exp(0.5) + 2 * exp(-1.5))))


def test_identical_and_distinct_competing_candidates_all_lower_score(spark, tmp_path):
    other_birthdates = [date(1991, 2, 3)] * 30 + [
        date(1989, 2, day) for day in range(1, 11)
    ]
    birthdate = date(1990, 6, 15)
    actual = propose_same_name_match(
        spark, tmp_path, [birthdate, *other_birthdates], birthdate
    )
    assert actual == (1, pytest.approx(exp(4.5) / (1 + exp(4.5) + 40 * exp(-1.5))))


def test_same_name_candidate_pairs_are_not_shuffled_or_materialized(
    spark, tmp_path, monkeypatch
):
    # All person records are synthetic.
    birthdates = [date(1900, 2, 3) + timedelta(days=40 * i) for i in range(600)]
    name = {"given_name": "Ina", "family_name": "Belu"}
    patient = {"lab_patient_id": 1, "first_name": "Ina", "last_name": "Belu"}
    source = write_export(
        tmp_path,
        person=[{"birthdate": day} for day in birthdates],
        person_name=[name | {"person_id": i + 1} for i in range(len(birthdates))],
        lab_person=[
            patient | {"birth_date": day, "uuid": f"uuid-{person_id}"}
            for person_id, day in enumerate(birthdates, 1)
        ],
    )
    materialized_dfs = []
    plans = []
    original_keep = Scratch.keep

    def keep_spy(scratch, df):
        plans.append(get_executed_plan(df))
        materialized_dfs.append(original_keep(scratch, df))
        return materialized_dfs[-1]

    monkeypatch.setattr(Scratch, "keep", keep_spy)
    matches_df = queries.match_lab_patients(spark, source).select(
        "lab_person_id", "person_id"
    )
    assert max(df.count() for df in materialized_dfs) <= len(birthdates)
    assert not re.search(
        r"hashpartitioning\(lab_person_id#\w+, person_id", "".join(plans)
    )
    assert collect_tuples(matches_df) == [
        (person_id, person_id) for person_id in range(5, len(birthdates) + 1, 5)
    ]


def test_candidate_is_scored_once_using_best_matching_name(spark, tmp_path):
    # All person records are synthetic.
    birthdate = date(1990, 6, 15)
    names_by_person = {
        1: ["Ina", "Inna", "Ina"],
        2: ["Ina", *["Inna"] * 20],
        3: ["Inna", "Belu"],
    }
    patient = {
        "lab_patient_id": 1,
        "first_name": "Ina",
        "last_name": "Belu",
        "birth_date": birthdate,
    }
    source = write_export(
        tmp_path,
        person=[
            {"birthdate": day}
            for day in (birthdate, date(1991, 2, 3), date(1989, 2, 3))
        ],
        person_name=[
            {"person_id": person_id, "given_name": given, "family_name": "Belu"}
            for person_id, names in names_by_person.items()
            for given in names
        ],
        lab_person=[patient | {"lab_person_id": lab_id} for lab_id in (1, 2, 2)],
    )
    score = pytest.approx(exp(4) / (1 + exp(4) + exp(-2) + exp(-3)))
    actual = collect_tuples(queries.match_lab_patients(spark, source).drop("held_out"))
    assert actual == [(1, 1, score), (2, 1, score), (2, 1, score)]


def test_matching_is_deterministic_and_ignores_held_out_links(spark, medium, tmp_path):
    blinded_rows = [
        (
            row | {"uuid": None, "identities": None}
            if row["lab_person_id"] % 5 == 0
            else row
        )
        for row in reversed(read_rows(medium, "lab_person"))
    ]
    clinical_tables = {
        name: read_rows(medium, name)[::-1] for name in ("person", "person_name")
    }
    blinded_export = write_export(tmp_path, lab_person=blinded_rows, **clinical_tables)
    columns = ("lab_person_id", "person_id", "score")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        blinded_matches = collect_tuples(
            queries.match_lab_patients(spark, blinded_export), *columns
        )
    assert blinded_matches == collect_tuples(
        queries.match_lab_patients(spark, medium), *columns
    )


def read_purchase_lines(export):
    lines = read_rows(export, "erp_line")
    return [line for line in lines if line["fact"] == "purchase" and line["line_date"]]


def test_lead_time_model_outperforms_training_mean_baseline(spark, export):
    lines = read_purchase_lines(export)
    train_labels = [
        line["days_to_receive"] for line in lines if line["line_date"] < TRAINING_END
    ]
    train_mean = fmean(days for days in train_labels if days is not None)
    rows = queries.predict_days_to_receive(spark, export).collect()
    assert len(rows) == len(lines) - len(train_labels) and all(
        row.predicted_days >= 0 for row in rows
    )
    labeled_rows = [row for row in rows if row.actual_days is not None]
    mae = fmean(abs(row.actual_days - row.predicted_days) for row in labeled_rows)
    assert mae < 0.8 * fmean(abs(row.actual_days - train_mean) for row in labeled_rows)


def test_lead_time_predictions_are_deterministic_and_ignore_held_out_labels(
    spark, medium, tmp_path
):
    null_labels = {"days_to_receive": None, "days_to_confirm": None}
    lines = [
        line | null_labels if line["line_date"] >= TRAINING_END else line
        for line in read_purchase_lines(medium)
    ]
    blinded_export = write_export(tmp_path, erp_line=lines[::-1])
    original_df, blinded_df = (
        queries.predict_days_to_receive(spark, source)
        for source in (medium, blinded_export)
    )
    assert collect_tuples(original_df.drop("actual_days")) == collect_tuples(
        blinded_df.drop("actual_days")
    )


def test_unseen_vendor_falls_back_to_global_lead_time_if_available(spark, tmp_path):
    held_out_line = {"fact": "purchase", "line_date": TRAINING_END, "partner_id": 99}
    train_line = {
        "fact": "purchase",
        "line_date": datetime(2021, 1, 1),
        "days_to_receive": 10,
    }
    for lines, expected in (
        ([held_out_line], None),
        ([held_out_line, train_line], 10.0),
    ):
        source = write_export(tmp_path / str(expected), erp_line=lines)
        assert collect_tuples(queries.predict_days_to_receive(spark, source)) == [
            (1, None, expected)
        ]
