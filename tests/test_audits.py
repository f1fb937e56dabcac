"""Tests for audits with no SQL equivalent, plus edge cases for those that have one."""

from datetime import timedelta

from tests.support import (
    NOON,
    find_connected_components,
    read_rows,
    collect_tuples,
    write_export,
)
from wardveil.plans.audits import privacy, queries


def test_identity_groups_match_connected_components(spark, export):
    people = {row["person_id"]: row for row in read_rows(export, "person")}
    match_keys = [
        (("clinical", person_id), "uuid", row["uuid"])
        for person_id, row in people.items()
    ]
    for card in read_rows(export, "patient_identifier"):
        if card["patient_id"] in people:
            match_keys.append(
                (("clinical", card["patient_id"]), "card", card["identifier"])
            )
    for row in read_rows(export, "lab_person"):
        record, identities = ("lab", row["lab_person_id"]), row["identities"] or []
        match_keys.append((record, "uuid", row["uuid"]))
        cards = (
            identity["identity_data"]
            for identity in identities
            if identity["identity_type"] == "ST"
        )
        match_keys += [(record, "card", card) for card in cards]
    for row in read_rows(export, "res_partner"):
        match_keys.append((("erp", row["partner_id"]), "card", row["partner_ref"]))

    first_record_by_key, edges = {}, []
    for record, kind, value in match_keys:
        key = (value or "").strip(" ").lower()
        linked_record = (
            record
            if key in ("", "0000000")
            else first_record_by_key.setdefault((kind, key), record)
        )
        edges.append((record, linked_record))
    expected = []
    for component in find_connected_components(edges):
        canonical_record = min(component)
        expected += [
            (*record, *canonical_record, len(component)) for record in component
        ]
    assert sorted(queries.link_identities(spark, export).collect()) == sorted(expected)


def test_column_profiles_are_exact_except_for_distinct_count(spark, export):
    profiles = queries.profile_identifying_columns(spark, export).collect()
    profiles_by_column = {profile.profiled: profile for profile in profiles}
    for name, columns in privacy.PERSONAL_COLUMNS.items():
        rows = read_rows(export, name)
        for column in columns:
            values = [row[column] for row in rows if row[column] is not None]
            non_blank = [
                value.strip(" ").lower() for value in values if value.strip(" ")
            ]
            profile = profiles_by_column.pop(f"{name}.{column}")
            assert profile[1:4] == (len(rows), len(non_blank), max(map(len, values)))
            assert abs(profile.approx_distinct - len(set(non_blank))) <= 0.05 * len(
                set(non_blank)
            )
    assert not profiles_by_column


def test_leak_audit_matches_whole_tokens_and_deduplicates_events(spark, tmp_path):
    # The notes and card numbers are synthetic test data.
    notes = ["x " * 100_000 + "ab1", "AB1,(ab1)éAB2", "AB12 xAB1", None]
    order = {"event_id": 1, "db_name": "erp", "category": "sale_order"}
    source = write_export(
        tmp_path,
        patient_identifier=[
            {"patient_id": 1, "identifier": card} for card in ("AB1 ", "ab1", "AB2")
        ],
        encounter=[{"patient_id": 1, "obs": [{"value_text": text} for text in notes]}],
        event_records=[order | {"payload": '{"customerId": "AB1", "note": "AB2 AB2"}'}]
        * 2,
    )
    leaks_df = queries.audit_identifier_leaks(spark, source)
    assert collect_tuples(leaks_df) == [("event", 1, 2, 1), ("note", 1, 4, 2)]


def test_value_bounds_are_inclusive_and_max_age_is_exclusive(spark, tmp_path):
    bounds = {"low_valid": 0, "low_normal": 2, "high_normal": 4, "high_valid": 6}
    reference_ranges = [{"max_age": 10}, {"gender": "M"}, {"min_age": 10} | bounds, {}]
    values = [-0.1, 0.0, 2.0, 4.0, 6.0, 6.1, float("nan")]
    obs = [
        {"concept_uuid": "c", "obs_datetime": NOON, "value_numeric": value}
        for value in values
    ]
    source = write_export(
        tmp_path,
        person=[{"gender": "F", "birthdate": NOON.date() - timedelta(3650)}, {}],
        encounter=[{"patient_id": 1, "obs": obs}, {"patient_id": 2, "obs": obs[:1]}],
        master_data=[
            *(
                {"entity": "result_limit", "ref_id": 9, "limits": limits}
                for limits in reference_ranges
            ),
            {"entity": "external_reference", "uuid": "c", "ref_id": 9},
        ],
    )
    expected_flags = [
        "invalid",
        "low",
        "normal",
        "normal",
        "high",
        "invalid",
        "invalid",
    ]
    actual = [
        row[3:] for row in collect_tuples(queries.flag_results_by_range(spark, source))
    ]
    assert actual == [*((3, flag) for flag in expected_flags), (None, "no_range")]
