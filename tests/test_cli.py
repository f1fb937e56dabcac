"""End-to-end tests that run CLI commands in typical operator workflows."""

import pytest

from tests.support import SECRET, settings, table, collect_tuples
from wardveil import cli
from wardveil.sources.store import Store, scan_table


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setenv(cli.SECRET_ENV_VAR, SECRET)

    def run_command(command, **options):
        flags = [
            arg for name, value in options.items() for arg in (f"--{name}", str(value))
        ]
        assert cli.main([*command.split(), *flags]) == 0
        return capsys.readouterr().out

    return run_command


def test_deidentify_subset_snapshot_and_restore_workflow(
    spark, run, small, tmp_path, target
):
    masked, demo, snapshot = (
        tmp_path / name for name in ("masked", "demo", "snapshot")
    )
    assert "kept" in run("deidentify --shift-visits", source=small, target=masked)
    run("subset --one-in 20", source=masked, target=demo)
    run("snapshot", source=demo, snapshot=snapshot)
    for _ in range(2):
        run("restore", snapshot=snapshot, target=target)
    assert scan_table(spark, target, "person").count() == 10
    assert len(run("superseded", store=target).splitlines()) == len(
        Store(spark, target).names
    )
    run("compact --tables person", store=target)
    assert "|person|0|190|0|10|" in run("compare", source=masked, to=target).replace(
        " ", ""
    )


def test_purge_and_load_from_files_workflow(spark, run, small, tmp_path, target):
    # The input files contain synthetic data.
    def write_csv(name, line):
        (tmp_path / name).write_text(f"header\n{line}")
        return tmp_path / name

    run("purge", source=small, target=target)
    staff_csv = write_csv("staff", "newcomer,A,B,F")
    run(
        "seed --add role=Surgeon --password-hash h --salt s",
        store=target,
        files=staff_csv,
    )
    new_user_df = scan_table(spark, target, "user_account").filter(
        "login_name = 'newcomer'"
    )
    assert collect_tuples(new_user_df, "password_hash", "salt") == [("h", "s")]
    assert "linked" in run(
        "link", store=target, files=write_csv("links", "user_role,newcomer,surgeon")
    )
    patients_csv = write_csv("people", "N1,A,,B,F,30")
    encounters_csv = write_csv("visits", "N1,2022-01-01 10:00:00,Visit")
    assert "short_lines" in run("validate patient", files=patients_csv)
    run(
        "load-patients",
        store=target,
        files=patients_csv,
        encounters=encounters_csv,
        location="Ward",
    )
    run("load-encounters", store=target, files=encounters_csv)
    assert collect_tuples(scan_table(spark, target, "encounter"), "location_name") == [
        ("Ward",)
    ]
    unknown_csv = write_csv("unknown", "no-such-concept")
    assert "unknown_key" in run("mark-saleable", store=target, files=unknown_csv)
    assert "unknown_key" in run("load-ranges", store=target, files=unknown_csv)
    assert "kept" in run("load-ranges --merge", store=target, files=unknown_csv)


def test_reporting_streaming_and_maintenance_commands_succeed(
    spark, run, small, tmp_path, target
):
    options = {"source": small, "today": "2022-09-15"}
    assert "spend" in run(
        "dashboard vendor --filter country=1,2", target=target, **options
    )
    run("query sample_patients", output=tmp_path / "sample", **options)
    assert spark.read.parquet(f"{tmp_path}/sample").count() == 100
    run("refresh", target=tmp_path / "refreshed", **options)
    run(
        "deidentify-lite",
        clinical=small,
        lab=small,
        erp=small,
        target=tmp_path / "lite",
    )
    assert "person_name" in run(
        "erase-voided", source=small, target=tmp_path / "erased"
    )
    run("branch", source=small, target=tmp_path / "branch")
    assert "erp_line" in run(
        "truncate --tables erp_document", store=tmp_path / "branch"
    )
    assert scan_table(spark, f"{tmp_path}/branch", "erp_line").isEmpty()
    table(spark, "event_records", [{"db_name": "lab"}]).write.parquet(
        f"{tmp_path}/inbox"
    )
    run("stream activity", inbox=tmp_path / "inbox", target=tmp_path / "activity")
    assert scan_table(spark, f"{tmp_path}/activity", "event_activity").count() == 1


def test_validation_report_is_not_truncated_for_many_files(
    spark, run, tmp_path, target
):
    (tmp_path / "files").mkdir()
    for i in range(1001):
        (tmp_path / "files" / f"{i}.csv").write_text("header\n")
    with settings(spark, {"spark.sql.files.openCostInBytes": "1k"}):
        assert (
            len(run("validate staff", files=tmp_path / "files").splitlines())
            == 1 + 1001
        )
        run("validate staff", files=tmp_path / "files", output=target)
    assert spark.read.parquet(target).count() == 1001


def test_missing_secret_or_input_exits_with_error_message(
    spark, small, target, monkeypatch, capsys
):
    monkeypatch.delenv(cli.SECRET_ENV_VAR, raising=False)
    assert cli.main(["deidentify", "--source", small, "--target", target]) == 1
    assert cli.SECRET_ENV_VAR in capsys.readouterr().err
    assert (
        cli.main(["load-ranges", "--store", target, "--files", f"{target}/absent"]) == 1
    )
    assert "does not exist" in capsys.readouterr().err


def test_deidentify_lite_requires_all_three_databases():
    with pytest.raises(SystemExit):
        cli.main(["deidentify-lite", "--clinical", "a", "--lab", "b", "--target", "c"])
