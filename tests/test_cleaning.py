"""Tests for cleaning and merging logs and alerts, with hand-calculated expected values."""

from pyspark.sql import functions as F

from keelwatch.channels import EXHAUST_PORTS, SUPPLIED_SPREAD
from keelwatch.operators.derived import DerivedChannel
from keelwatch.operators.history import (
    apply_changes,
    retain_recent,
    union_with_schema_evolution,
)
from keelwatch.plans.telemetry import parse_logs
from keelwatch.queries import alerts, history, inputs, logs
from keelwatch.schemas import TELEMETRY
from keelwatch.sinks.destination import Destination
from keelwatch.sources.tables import FleetTables
from tests.builders import (
    parse_ts,
    build_log_rows,
    read_input_tables,
    collect_sorted_rows,
    table,
    write_input_tables,
)
from tests.comparing import assert_same_rows

REGISTRY = [(1, "ENG00001", "V12"), (2, "AUX00002", "L6")]
NOON = "2024-10-01 12:00:00"


def write_inputs_with_log(input_dir, headers, *lines, **tables):
    rows = build_log_rows("Boat_ENG00001.csv", ["Sample Time", *headers], *lines)
    return write_input_tables(
        input_dir, log_rows=rows, asset_registry=REGISTRY, **tables
    )


def test_resolves_header_per_file_without_falling_back_on_null(spark, tmp_path):
    input_dir = write_inputs_with_log(
        tmp_path, ["Load", "Engine Load Factor [%]", "RPM"], [NOON, "55", None, "9"]
    )
    assert collect_sorted_rows(
        logs.clean_log_samples(spark, input_dir), "load_pct", "rpm"
    ) == [(None, 9)]


def test_split_moves_columns_and_copies_only_timestamp(spark, tmp_path):
    rules = [(1, "split", "ENG00001", "Aux A", "AUX00002")]
    input_dir = write_inputs_with_log(
        tmp_path, ["Speed", "Aux A Speed"], [NOON, "1", "2"], asset_rules=rules
    )
    assert collect_sorted_rows(
        logs.split_multi_engine_logs(spark, input_dir), "asset", "headers", "cells"
    ) == [
        ("AUX00002", ["Sample Time", "Aux A Speed"], [NOON, "2"]),
        ("ENG00001", ["Sample Time", "Speed"], [NOON, "1"]),
    ]


def test_upsert_replaces_entire_row_and_reports_rejected_lines(spark, tmp_path):
    input_dir = write_inputs_with_log(
        tmp_path / "in",
        ["RPM", "Load"],
        [NOON, "950", "-9999"],
        [NOON, "-9999", None],
        ["yesterday", "800"],
        engine_history=[("ENG00001", parse_ts(NOON), 40.0, 900.0)],
        invalid_values=[("reading", "-9999")],
    )
    merged_df = history.telemetry_history(spark, input_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(merged_df, "rpm", "load_pct") == [(950, None)]

    release = Destination(spark, str(tmp_path / "out")).current()
    assert collect_sorted_rows(
        release.table("rejected_lines"), "file_name", "row_seq", "cells", "reason"
    ) == [
        ("Boat_ENG00001.csv", 2, [NOON, "-9999", None], "empty"),
        ("Boat_ENG00001.csv", 3, ["yesterday", "800"], "bad_time"),
    ]
    assert release.table("missing_channels").count() == 7


def test_supplied_value_takes_precedence_over_derived_value(spark, tmp_path):
    input_dir = write_inputs_with_log(
        tmp_path,
        [EXHAUST_PORTS[1], EXHAUST_PORTS[2], SUPPLIED_SPREAD, "RPM"],
        [NOON, "400", "460", None, None],
        [NOON, "400", "460", "7", "900"],
        asset_rules=[(1, "profile", "ENG00001", None, "cylinder")],
    )
    tables = FleetTables(spark, input_dir)
    derived_channels = [
        DerivedChannel("rpm", F.lit(1), ["ENG00001"]),
        DerivedChannel("boost", F.lit(2), ["AUX00002"]),
        DerivedChannel("half spread", F.col("cyl_spread") / 2),
    ]
    parsed_df, _ = parse_logs(inputs.load_raw_logs(tables), tables, derived_channels)
    assert collect_sorted_rows(
        parsed_df, "cyl_spread", "rpm", "boost", "extras.half spread"
    ) == [
        (60, 1, None, 30),
        (7, 900, None, 3.5),
    ]


def test_retention_cutoff_is_inclusive(spark):
    timestamps = [
        parse_ts("2024-07-01"),
        parse_ts("2024-01-03"),
        parse_ts("2024-01-02 23:59:59"),
        None,
    ]
    history_df = table(
        spark, "engine_history", [(f"ENG{i}", ts) for i, ts in enumerate(timestamps)]
    )
    assert collect_sorted_rows(retain_recent(history_df), "asset") == [
        ("ENG0",),
        ("ENG1",),
    ]
    assert retain_recent(history_df, days=None).count() == 3


def test_union_widens_types_and_fills_missing_columns(spark):
    first_df = spark.sql("SELECT 1 AS number, 2.5D AS mixed, 'a' AS only_first")
    second_df = spark.sql("SELECT 'n/a' AS mixed, 0.5D AS number")
    assert collect_sorted_rows(union_with_schema_evolution(first_df, second_df)) == [
        (0.5, "n/a", None),
        (1.0, "2.5", "a"),
    ]


def test_reingesting_latest_export_is_idempotent(spark, awkward_fleet, tmp_path):
    tables = read_input_tables(awkward_fleet)
    tables["log_rows"] += [
        r | {"export_id": 101} for r in tables["log_rows"] if r["export_id"] == 100
    ]
    reingested_df = history.telemetry_history(
        spark, write_input_tables(tmp_path, **tables)
    )
    assert_same_rows(reingested_df, history.telemetry_history(spark, awkward_fleet))


def test_change_feed_syncs_replica_idempotently(spark, awkward_fleet, tmp_path):
    history.history_change_feed(spark, awkward_fleet, str(tmp_path))
    changes_df = Destination(spark, str(tmp_path)).current().table("history_changes")
    merged_df = history.telemetry_history(spark, awkward_fleet).select(*TELEMETRY.names)
    replica_df = apply_changes(
        FleetTables(spark, awkward_fleet)["engine_history"], changes_df
    )
    assert_same_rows(replica_df, merged_df)
    assert_same_rows(apply_changes(replica_df, changes_df), merged_df)


def test_blocklist_drops_alerts_by_code_and_nulls_other_matching_fields(
    spark, tmp_path
):
    common_fields = (1, "Boat - ENG00001", parse_ts(NOON), "Event", "ECM")
    input_dir = write_input_tables(
        tmp_path,
        alert_rows=[
            (*common_fields, "X", "Low", "dropped"),
            (*common_fields, "12", "Low", "X"),
        ],
        alert_summaries=[(1, "Boat - ENG00001", 1, None, 2)],
        asset_registry=REGISTRY,
        invalid_values=[("alert", "X")],
        stored_alerts=None,
    )
    assert collect_sorted_rows(
        alerts.alert_history(spark, input_dir), "code", "description"
    ) == [("12", None)]


def test_default_header_aliases_match_fleet_aliases(spark, small_fleet, empty_fleet):
    default_aliases, fleet_aliases = (
        FleetTables(spark, f)["header_aliases"] for f in (empty_fleet, small_fleet)
    )
    assert_same_rows(default_aliases, fleet_aliases)


def test_applies_large_invalid_value_lists_without_truncation(spark, tmp_path):
    common_fields = (1, "ENG00001", None, None, None)
    input_dir = write_inputs_with_log(
        tmp_path,
        ["Load", "RPM"],
        [NOON, "19999.0", "20000"],
        [NOON, "0.5", "-0"],
        alert_rows=[(*common_fields, "19999"), (*common_fields, "20000", "0", "7.0")],
        alert_summaries=[(1, "ENG00001", 1)],
        invalid_values=[
            (name, str(n)) for name in ("reading", "alert") for n in range(20_000)
        ],
    )
    samples = logs.clean_log_samples(spark, input_dir)
    assert collect_sorted_rows(samples, "load_pct", "rpm") == [
        (0.5, None),
        (None, 20_000),
    ]
    valid_alerts = collect_sorted_rows(
        alerts.alert_history(spark, input_dir), "code", "severity", "description"
    )
    assert valid_alerts == [("20000", None, "7.0")]
