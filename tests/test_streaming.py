"""Tests that stop each stream, replay its last micro-batch and resume it with more input."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import NOON, table, collect_tuples
from wardveil import cli
from wardveil.plans.loading import encounters
from wardveil.sources.store import Store
from wardveil.streaming import forwarding, loading, totals
from wardveil.streaming.runner import read_parquet_stream

LONG_AGO = datetime(2020, 1, 31, 23)


def delete_last_commit(target):
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(target) / "_progress" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def run(spark, tmp_path, target):
    def run_with_crashes(job, table_name, *batches):
        input_dir = str(tmp_path / "inbox")
        for rows in batches:
            table(spark, table_name, rows).coalesce(1).write.mode("append").parquet(
                input_dir
            )
            job(
                read_parquet_stream(spark, input_dir, table_name), target=target
            ).awaitTermination()
            delete_last_commit(target)
        return Store(spark, target)

    return run_with_crashes


def test_events_are_redacted_and_forwarded_exactly_once(run):
    # The events are synthetic test data.
    payload = '{"customerId":"A"}'
    order = {
        "event_id": 1,
        "db_name": "erp",
        "category": "sale_order",
        "payload": payload,
    }
    patient = {"event_id": 2, "db_name": "clinical", "category": "PATIENT"}
    late_event = {
        "event_id": 3,
        "db_name": "lab",
        "category": "Patient",
        "event_time": LONG_AGO,
    }
    store = run(
        forwarding.forward_events,
        "event_records",
        [order, order, patient],
        [order, late_event],
    )
    forwarded_rows = collect_tuples(store.read("event_records"), "event_id", "payload")
    assert forwarded_rows == [(1, '{"customerId":"XXX123456"}'), (3, None)]


def test_encounter_lines_are_loaded_or_quarantined_exactly_once(spark, run):
    def build_upload(name, *lines):
        return [
            {"file_name": name, "file_kind": "encounter", "line_text": line}
            for line in ("", *lines)
        ]

    # The lines are synthetic test data.
    valid_line = "a1,2022-01-01 10:00:00,Visit"
    identifiers_df = table(
        spark, "patient_identifier", [{"patient_id": 7, "identifier": "A1 "}]
    )
    job = partial(loading.load_encounters, patient_identifier=identifiers_df)
    store = run(
        job,
        "upload_line",
        build_upload("a", valid_line, "a1,yesterday"),
        build_upload("b", valid_line, '"'),
    )
    assert collect_tuples(
        loading.load_outcomes(store), "file_name", "line_no", "status", "patient_id"
    ) == [
        ("a", 2, "inserted", 7),
        ("a", 3, "bad_value", None),
        ("b", 2, "inserted", 7),
        ("b", 3, "malformed", None),
    ]
    assert collect_tuples(store.read(loading.QUARANTINE_TABLE), "line_text") == [
        ('"',),
        ("a1,yesterday",),
    ]


def test_order_spanning_batches_is_counted_once(run):
    def build_sale(order_id, line_date=NOON):
        order_fields = {"doc_id": order_id, "line_date": line_date}
        return {
            "fact": "sale",
            "doc_state": "sale",
            "amount": Decimal("0.10"),
        } | order_fields

    late_sale = build_sale(1, LONG_AGO)
    store = run(
        totals.track_sales,
        "erp_line",
        [build_sale(1), build_sale(None)],
        [build_sale(1), build_sale(2), late_sale],
    )
    assert collect_tuples(store.read(totals.SALES_TOTALS_TABLE)) == [
        (date(2020, 1, 1), None, 1, 1, 0.0, 0.1),
        (date(2022, 9, 1), None, 4, 2, 0.0, 0.4),
    ]


def test_latest_inventory_entry_uses_event_time_not_arrival_order(spark, run):
    def build_entry(product_id, amount, line_date):
        return {
            "fact": "valuation",
            "product_id": product_id,
            "amount": amount,
            "line_date": line_date,
        }

    product_types = ("product", "product", "service")
    products = (
        {"entity": "product", "entry_value": product_type}
        for product_type in product_types
    )
    job = partial(
        totals.track_inventory, master_data=table(spark, "master_data", products)
    )
    first_batch = [
        build_entry(1, 5, NOON),
        build_entry(2, 1, None),
        build_entry(3, 1, NOON),
    ]
    store = run(job, "erp_line", first_batch, [build_entry(1, -7, LONG_AGO)])
    assert collect_tuples(store.read(totals.INVENTORY_VALUE_TABLE)) == [
        (1, None, 2, 0.0, -2.0, NOON),
        (2, None, 1, 0.0, 1.0, None),
    ]


def test_duplicates_in_later_batches_count_as_redeliveries(run):
    event_1, event_2 = ({"event_id": event_id, "db_name": "lab"} for event_id in (1, 2))
    store = run(
        totals.track_events, "event_records", [event_1, event_1], [event_1, event_2]
    )
    activity_df = store.read(totals.EVENT_ACTIVITY_TABLE)
    assert collect_tuples(activity_df) == [(NOON.date(), "lab", None, 2, 2, NOON, NOON)]


def test_most_duplicates_are_dropped_before_state_store(spark, tmp_path, target):
    input_dir = str(tmp_path / "inbox")
    table(
        spark, "event_records", [{"event_id": 1, "db_name": "erp"}] * 5000
    ).write.parquet(input_dir)
    query = forwarding.forward_events(
        read_parquet_stream(spark, input_dir, "event_records"), target
    )
    query.awaitTermination()
    (state,) = query.recentProgress[0].stateOperators
    assert (
        state.numRowsTotal == 1 and state.customMetrics["numDroppedDuplicateRows"] < 500
    )


def test_checkpoint_behind_target_fails_instead_of_skipping_rows(spark, run, target):
    with Store(spark, target).draft() as draft:
        draft.notes["batch"] = 5
    with pytest.raises(StreamingQueryException, match="lost its progress"):
        run(totals.track_events, "event_records", [{"db_name": "lab"}])


def test_stream_with_trigger_interval_processes_files_as_they_arrive(
    spark, tmp_path, target
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = totals.track_events(
        read_parquet_stream(spark, str(input_dir), "event_records"), target, "1 second"
    )
    try:
        for _ in range(2):
            event_df = table(spark, "event_records", [{"db_name": "lab"}])
            event_df.write.mode("append").parquet(str(input_dir))
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    totals.track_events(
        read_parquet_stream(spark, str(input_dir), "event_records"), target
    ).awaitTermination()
    activity_df = Store(spark, target).read(totals.EVENT_ACTIVITY_TABLE)
    assert query.lastProgress is not None
    assert collect_tuples(activity_df, "event_count", "redeliveries") == [(1, 1)]


def test_running_stream_tolerates_compaction_between_and_during_batches(
    spark, tmp_path, target, monkeypatch
):
    def compact():
        assert (
            cli.main(["compact", "--store", target, "--tables", loading.ARRIVED_TABLE])
            == 0
        )

    def validate_with_concurrent_write(*args):
        monkeypatch.undo()
        with Store(spark, target).draft() as draft:
            draft.write(draft.store.tables())
        return encounters.judge_encounters(*args)

    def inject_concurrent_write():
        monkeypatch.setattr(
            encounters, "judge_encounters", validate_with_concurrent_write
        )

    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    identifiers_df = table(
        spark, "patient_identifier", [{"patient_id": 7, "identifier": "A1"}]
    )
    stream_df = read_parquet_stream(spark, str(input_dir), "upload_line")
    query = loading.load_encounters(
        stream_df, identifiers_df, target, interval="1 second"
    )
    try:
        # The line is synthetic test data.
        line = {
            "line_no": 2,
            "file_kind": "encounter",
            "line_text": "a1,2022-01-01 10:00:00,Visit",
        }
        for name, post_batch_hook in zip(
            "abc", (compact, inject_concurrent_write, compact)
        ):
            batch_df = table(spark, "upload_line", [line | {"file_name": name}])
            batch_df.coalesce(1).write.mode("append").parquet(str(input_dir))
            query.processAllAvailable()
            post_batch_hook()
    finally:
        query.stop()
    ingested_df = Store(spark, target).read(loading.ARRIVED_TABLE)
    assert collect_tuples(ingested_df, "file_name") == [("a",), ("b",), ("c",)]
