"""Tests for settings workbooks and multi-fleet refreshes. All workbooks are synthetic."""

from datetime import date

from pyspark.sql import functions as F

from keelwatch.plans.fleets import refresh_fleets
from keelwatch.plans.refresh import RefreshOptions
from keelwatch.queries.fleet import fleet_refresh, refresh_each_fleet
from keelwatch.queries.uploads import scan_settings_workbooks
from keelwatch.sinks.destination import Destination
from keelwatch.sources import settings
from keelwatch.sources.tables import FleetTables
from tests.builders import (
    build_zip_archive,
    parse_ts,
    build_log_file,
    read_input_tables,
    collect_sorted_rows,
    build_workbook,
    write_input_tables,
)
from tests.comparing import assert_same_rows


def test_settings_scan_casts_values_and_skips_remark_only_rows(spark, tmp_path):
    sheets = {
        "ASSET_LIST": [["Remark", "Serial"], ["only this"], [None, 12345678]],
        "DadosInvalidos": [
            [],
            [-273.14999999999998],
            [1e-7],
            [1e23],
            ["a_x000D__x005F_x000D_"],
        ],
        "By Model": [["Target SMH", "Model"], ["soon"], [250, "V12"]],
        "By Model (old)": [["Model"], ["L6"]],
    }
    (tmp_path / "in/settings/fleet_id=4").mkdir(parents=True)
    (tmp_path / "in/settings/fleet_id=4/any.name").write_bytes(build_workbook(sheets))
    (tmp_path / "in/settings/notes.txt").write_text("no workbook")
    settings_df = scan_settings_workbooks(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert [
        tuple(value for value in row if value is not None)
        for row in collect_sorted_rows(settings_df)
    ] == [
        (1, 4, "invalid_readings", 2, "-273.15"),
        (1, 4, "invalid_readings", 3, "0.0000001"),
        (1, 4, "invalid_readings", 4, "1" + "0" * 23),
        (1, 4, "invalid_readings", 5, "a\r_x000D_"),
        (1, 4, "plans", 2),
        (1, 4, "plans", 3, "V12", 250),
        (1, 4, "registry", 3, "12345678"),
    ]
    quarantine_df = (
        Destination(spark, str(tmp_path / "out")).current().table("unreadable_settings")
    )
    assert collect_sorted_rows(quarantine_df, "upload_name") == [("notes.txt",)]


def test_ids_are_ordered_by_workbook_name_then_row(spark, tmp_path):
    (tmp_path / "settings").mkdir()
    for name in "ba":
        plans = [["Maintenance Name"], [f"{name}1"], [f"{name}2"]]
        (tmp_path / f"settings/{name}.xlsx").write_bytes(
            build_workbook({"By Model": plans})
        )
    tasks = dict(
        collect_sorted_rows(
            FleetTables(spark, str(tmp_path))["service_plans"], "plan_id", "task"
        )
    )
    assert [tasks[plan_id] for plan_id in sorted(tasks)] == ["a1", "a2", "b1", "b2"]


def test_each_fleet_applies_its_own_settings_to_a_shared_engine(spark, tmp_path):
    registry = [["Serial", "Model"], ["ENG00001", "V12"]]
    renames = [["SN", "Nome da coluna", "Renomear para"], ["ENG00001", "Carga", "Load"]]
    workbooks = [
        (1, {"ASSET_LIST": [*registry, ["NEW:0002"]], "AlertasDelete": [[], ["E1"]]}),
        (1, {"AlertasDelete": [], "By Model": [["Model", "Target SMH"], ["V12", 200]]}),
        (1, {"ListaParm": renames}),
        (
            2,
            {
                "ASSET_LIST": registry,
                "DadosInvalidos": [[], [110]],
                "AlertasDelete": [[], ["E1"]],
            },
        ),
    ]
    files = [
        (file_id, fleet_id, "any", build_workbook(sheets))
        for file_id, (fleet_id, sheets) in enumerate(workbooks)
    ]
    log_rows = ["10/1/24 0:00", 100, 5], ["10/1/24 10:00", 110]
    log = build_log_file(["Sample Time", "SMH", "Carga"], *log_rows)
    alerts = {
        "Engine Event Summary": [["Unit Name", "Low Severity Count"], ["ENG00001", 1]],
        "ENG00001": [["Code"], ["E1"]],
    }
    input_dir = write_input_tables(
        tmp_path / "in",
        settings_files=[
            *files,
            (8, 2, "cut off", files[0][3][:-9]),
            (9, 3, "empty", b""),
        ],
        export_files=[
            (1, 1, "logs", "a", build_zip_archive({"ENG00001.csv": log})),
            (2, 1, "alerts", "b", build_workbook(alerts)),
        ],
        engine_history=[
            ("ENG00001", parse_ts("2024-01-01")),
            ("NEW:0002", parse_ts("2024-09-01")),
        ],
    )
    first_run, second_run = (
        collect_sorted_rows(refresh_each_fleet(spark, input_dir, str(tmp_path / "out")))
        for _ in "12"
    )
    assert first_run == second_run
    assert [
        row for row in first_run if row[1] in ("history", "alerts", "forecast")
    ] == [
        (1, "alerts", "ENG00001", 1, None, None),
        (1, "forecast", "ENG00001", 1, None, date(2024, 10, 10)),
        (1, "history", "ENG00001", 2, 3, None),
        (1, "history", "NEW:0002", 1, 0, None),
        (2, "history", "ENG00001", 2, 1, None),
    ]
    missing_df = (
        Destination(spark, str(tmp_path / "out")).current().table("missing_settings")
    )
    assert collect_sorted_rows(missing_df.groupBy("fleet_id").count()) == [
        (1, 1),
        (2, 2),
        (3, 5),
    ]
    assert list((tmp_path / "out/current/fleet_history/fleet_id=2").glob("*.csv"))


def test_incremental_refresh_skips_unchanged_partitions_and_rebuild_resets_history(
    spark, tmp_path
):
    stored_rows = [("ENG00001", parse_ts(f"2024-{month}-01")) for month in ("04", "08")]
    stored_rows.append(("ENG00002", parse_ts("2024-07-01")))
    destination = Destination(spark, str(tmp_path / "out"))

    def run_refresh(run_id, serials, day, rebuild=False):
        registry = build_workbook(
            {"ASSET_LIST": [["Serial"], *([serial] for serial in serials)]}
        )
        log = build_log_file(["Sample Time", "SMH"], [f"{day}/24 0:00", 100 + run_id])
        input_dir = write_input_tables(
            tmp_path / f"in{run_id}",
            settings_files=[(run_id, 1, "any", registry)],
            export_files=[
                (run_id, run_id, "logs", "a", build_zip_archive({"ENG00001.csv": log}))
            ],
            engine_history=stored_rows,
        )
        options = RefreshOptions(rebuild, trends=None)
        release = refresh_fleets(FleetTables(spark, input_dir), destination, options)
        history_df = release.export("fleet_history").select(F.month("ts"), "smh")
        return (
            sorted(map(tuple, history_df.collect())),
            release.manifest.tables["fleet_history"],
        )

    all_serials = ["ENG00001", "ENG00002"]
    rows, initial_partitions = run_refresh(1, all_serials, "10/1")
    assert rows == [(4, None), (7, None), (8, None), (10, 101)]
    # April's sample expires and October's is replaced. The second engine is removed, then re-added.
    run_refresh(2, all_serials[:1], "10/1")
    rows, partitions = run_refresh(3, all_serials, "11/1")
    assert rows == [(7, None), (8, None), (10, 102), (11, 103)]
    unchanged_partitions = [
        key for key in partitions if partitions[key] == initial_partitions.get(key)
    ]
    assert unchanged_partitions == ["2024-07-01_0", "2024-08-01_0"]
    assert run_refresh(4, all_serials, "12/1", rebuild=True)[0] == [(12, 104)]


def test_multi_fleet_refresh_matches_single_fleet_refresh(spark, small_fleet, tmp_path):
    refresh_each_fleet(spark, small_fleet, str(tmp_path / "all"))
    settings_df = settings.read_settings(
        FleetTables(spark, small_fleet)["settings_files"]
    ).rows
    rows = (
        settings.drop_empty_settings(settings.get_latest_settings(settings_df))
        .filter("fleet_id = 1")
        .toArrow()
        .to_pylist()
    )

    def get_setting_rows(setting, *id_columns, **overrides):
        setting_rows = [row | overrides for row in rows if row["setting"] == setting]
        return [
            row | dict.fromkeys(id_columns, row["sheet_row"]) for row in setting_rows
        ]

    tables = read_input_tables(small_fleet)
    fleet_assets = {row["asset"] for row in get_setting_rows("registry")}
    channel_by_header = {
        alias["header"]: alias["channel"] for alias in tables["header_aliases"]
    }
    renames = get_setting_rows("renames", "rule_id", kind="rename")
    for rule in renames:
        rule["target_name"] = channel_by_header.get(
            rule["target_name"], rule["target_name"]
        )
    for name in ("engine_history", "stored_alerts"):
        tables[name] = [row for row in tables[name] if row["asset"] in fleet_assets]
    tables["asset_rules"] = renames + [
        r for r in tables["asset_rules"] if r["kind"] != "rename"
    ]
    tables["asset_registry"] = get_setting_rows("registry", "entry_id")
    tables["service_plans"] = get_setting_rows("plans", "plan_id")
    tables["invalid_values"] = get_setting_rows("invalid_readings", list_name="reading")
    tables["invalid_values"] += get_setting_rows("alert_blocklist", list_name="alert")
    fleet_refresh(
        spark, write_input_tables(tmp_path / "in", **tables), str(tmp_path / "alone")
    )

    multi_release, single_release = (
        Destination(spark, str(tmp_path / subdir)).current()
        for subdir in ("all", "alone")
    )
    assert len(single_release.manifest.exports) == 6
    for name in single_release.manifest.exports:
        fleet_df = (
            multi_release.export(f"fleet_{name}")
            .filter(F.col("fleet_id") == 1)
            .drop("fleet_id")
        )
        assert_same_rows(fleet_df, single_release.export(name))
