"""End-to-end refresh tests using the library API and the CLI."""

from datetime import date

import pytest

from keelwatch import cli
from keelwatch.channels import EXHAUST_PORTS
from keelwatch.plans import refresh
from keelwatch.queries import alerts, history, sql
from keelwatch.queries.fleet import fleet_rebuild, fleet_refresh
from keelwatch.sinks.destination import Destination
from keelwatch.sinks.partitioned import record_partitioning
from keelwatch.sources.tables import FleetTables
from tests.builders import (
    build_zip_archive,
    parse_ts,
    build_log_file,
    collect_sorted_rows,
    table,
    build_workbook,
    write_input_tables,
)


@pytest.fixture
def site(tmp_path):
    """Create a synthetic fleet with an upload directory and two stored samples."""
    (tmp_path / "in/uploads").mkdir(parents=True)
    write_input_tables(
        tmp_path / "in",
        export_files=None,
        engine_history=[
            ("OLD00001", parse_ts("2024-01-01")),
            ("OLD00001", parse_ts("2024-06-01")),
        ],
        stored_alerts=[("OLD00001", None, None, None, "E0")],
        asset_registry=[(1, "ENG00001", "V12")],
        asset_rules=[(1, "profile", "ENG00001", None, "cylinder")],
        service_plans=[(1, "V12", "Oil", "Preventive", 250.0)],
    )
    return tmp_path


def write_export(base_dir, export_id, day):
    export_dir = base_dir / f"in/uploads/export_id={export_id}"
    export_dir.mkdir()
    log = build_log_file(
        ["Sample Time", "SMH", EXHAUST_PORTS[1]], [f"{day} 06:00:00", "100", "400"]
    )
    (export_dir / "logs.zip").write_bytes(
        build_zip_archive({"ENG00001.csv": log, "STRANGER.csv": log})
    )
    summary = [["Unit Name", "Low Severity Count"], ["ENG00001", 1]]
    sheets = {
        "Engine Event Summary": summary,
        "ENG00001": [["Code"], [f"E{export_id}"]],
    }
    (export_dir / "alerts.xlsx").write_bytes(build_workbook(sheets))


def run(spark, base_dir, job=fleet_refresh):
    summary_df = job(spark, str(base_dir / "in"), str(base_dir / "out"))
    return {(row.output_name, row.asset): row.n_rows for row in summary_df.collect()}


def test_refresh_is_incremental_idempotent_and_atomic(spark, site, monkeypatch):
    write_export(site, 1, "2024-10-01")
    first_counts = run(spark, site)
    assert (
        first_counts["history", "OLD00001"],
        first_counts["history", "ENG00001"],
    ) == (2, 1)
    destination = Destination(spark, str(site / "out"))
    with destination.publishing() as draft:
        draft.write_table("unrelated", spark.range(1))
    assert run(spark, site) == first_counts

    release = destination.current()
    assert collect_sorted_rows(release.table("unregistered_logs"), "asset") == [
        ("STRANGER",)
    ]
    assert (400,) in collect_sorted_rows(
        release.export("history"), f"`{EXHAUST_PORTS[1]}`"
    )

    def raise_interrupted(*_):
        raise InterruptedError

    write_export(site, 2, "2024-10-02")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "publish_trends", raise_interrupted)
        run(spark, site)
    assert destination.current().manifest == release.manifest

    second_counts = run(spark, site)
    assert (
        second_counts["history", "OLD00001"],
        second_counts["history", "ENG00001"],
    ) == (1, 2)
    assert (
        second_counts["alerts", "OLD00001"],
        second_counts["alerts", "ENG00001"],
    ) == (1, 2)

    assert run(spark, site, fleet_rebuild) == {
        ("history", "ENG00001"): 2,
        ("alerts", "ENG00001"): 2,
        ("forecast", "ENG00001"): 1,
    }


def read_csv_first_column(base_dir, output_name):
    files = sorted((base_dir / "out/current" / output_name).glob("*.csv"))
    return [
        line.split(",")[0]
        for file in files
        for line in file.read_text().splitlines()[1:]
    ]


def test_refresh_rewrites_only_changed_partitions_and_keeps_current_exports_complete(
    spark, site, monkeypatch
):
    timestamps = [
        "2024-04-03",
        "2024-04-04",
        "2024-04-04 07:00",
        "2024-06-01",
        "2024-09-01",
    ]
    history_df = table(
        spark, "engine_history", [("OLD00001", parse_ts(ts)) for ts in timestamps]
    )
    destination = Destination(spark, str(site / "out"))
    with Destination(spark, destination.root).publishing() as other_draft:
        record_partitioning(other_draft, "day")
        other_draft.write_table("rejected_lines", spark.range(1))
    (site / "out/theirs.txt").write_text("someone else's")

    def refresh_and_get_partitions(export_id):
        tables = FleetTables(spark, str(site / "in"), engine_history=history_df)
        uploads_df = tables["export_files"].filter(f"export_id = {export_id}")
        batch_tables = tables.replacing(export_files=uploads_df)
        options = refresh.RefreshOptions(trends=None, prune=True)
        return refresh.refresh(batch_tables, destination, options).manifest.tables[
            "history"
        ]

    write_export(site, 1, "2024-10-01")
    write_export(site, 2, "2024-10-02")
    old_partitions = refresh_and_get_partitions(1)
    old_timestamps = read_csv_first_column(site, "history")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(refresh, "publish_forecast", None)
        refresh_and_get_partitions(2)
    assert (
        len(old_timestamps) == 6
        and read_csv_first_column(site, "history") == old_timestamps
    )

    # The retention cutoff is 06:00 on 4 April.
    new_partitions = refresh_and_get_partitions(2)
    changed = {
        key
        for key in old_partitions | new_partitions
        if old_partitions.get(key) != new_partitions.get(key)
    }
    assert changed == {"2024-04-03_0", "2024-04-04_0", "2024-10-02_0"}
    expected = ["2024-10-01 06:00", "2024-10-02 06:00", *timestamps[2:]]
    assert list(map(parse_ts, read_csv_first_column(site, "history"))) == list(
        map(parse_ts, expected)
    )
    assert destination.unused_folders() == [f"{destination.root}/{other_draft.folder}"]
    assert (site / "out/theirs.txt").exists()

    refresh_and_get_partitions(2)
    assert list(map(parse_ts, read_csv_first_column(site, "history"))) == list(
        map(parse_ts, expected)
    )
    refresh_and_get_partitions(3)
    assert sorted(destination.current().renewed_exports()) == ["alerts", "history"]
    assert read_csv_first_column(site, "forecast") == ["ENG00001"]


def test_exports_only_histories_when_there_are_no_valid_samples(spark, site):
    (site / "in/uploads/damaged.zip").write_bytes(b"made-up junk")
    assert run(spark, site) == {("history", "OLD00001"): 2, ("alerts", "OLD00001"): 1}
    assert (
        Destination(spark, str(site / "out")).current().table("unreadable_logs").count()
        == 1
    )


def test_refresh_from_raw_files_without_input_tables(spark, tmp_path):
    (tmp_path / "in/uploads").mkdir(parents=True)
    (tmp_path / "in/settings").mkdir()
    write_export(tmp_path, 1, "2024-10-01")
    settings = {
        "ASSET_LIST": [["Serial", "Model"], ["ENG00001", "V12"]],
        "By Model": [["Model", "Maintenance Name", "Target SMH"], ["V12", "Oil", 250]],
        **dict.fromkeys(("ListaParm", "DadosInvalidos", "AlertasDelete", "By SN"), ()),
    }
    (tmp_path / "in/settings/all.xlsx").write_bytes(build_workbook(settings))
    history_csv = "Timestamp,Asset,SMH\n2024-10-01 01:00:00,ENG00001,95.0\n"
    (tmp_path / "in/engine_history.csv").write_text(history_csv)

    assert run(spark, tmp_path)["history", "ENG00001"] == 2
    forecast_df = Destination(spark, str(tmp_path / "out")).current().export("forecast")
    assert collect_sorted_rows(forecast_df, "task", "smh_by_day", "due_by_smh") == [
        ("Oil", 5, date(2024, 10, 31))
    ]


def test_missing_input_fails_before_writing_output(spark, tmp_path):
    input_dir = write_input_tables(tmp_path / "in", service_plans=None)
    with pytest.raises(SystemExit, match="service_plans is missing"):
        cli.main(["refresh", "--input", input_dir, "--output", str(tmp_path / "out")])
    assert not (tmp_path / "out").exists()


def test_cli_commands_end_to_end(spark, site, capsys):
    write_export(site, 1, "2024-10-01")
    path_args = ["--input", str(site / "in"), "--output", str(site / "out")]
    cli.main(["refresh", *path_args, "--no-trends", "--run-date", "2024-10-02"])
    cli.main(["query", "upload_audit", *path_args])
    cli.main(["stream", "latest-readings", *path_args])
    capsys.readouterr()
    cli.main(["outputs", *path_args[2:]])
    outputs = {
        tuple(line.split("\t")[:2]) for line in capsys.readouterr().out.splitlines()
    }
    assert {
        ("csv", "forecast"),
        ("table", "upload_audit"),
        ("table", "latest_readings"),
    } <= outputs
    assert ("csv", "status") not in outputs
    cli.main(["list"])
    assert "trend_report" in capsys.readouterr().out
