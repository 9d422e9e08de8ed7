"""Boundary condition tests for reports, with hand-calculated expected values."""

from datetime import date, timedelta

import pytest

from keelwatch.queries.catalog import QUERIES
from tests.builders import (
    parse_ts,
    build_log_rows,
    collect_sorted_rows,
    write_input_tables,
)

MIDNIGHT = parse_ts("2024-03-10")
REGISTRY = [(1, "ENG00001", "V12")]
MAINTENANCE_PLANS = [
    (1, "V12", "Oil", None, 1000.0),
    (2, "V12", "Filter", None, 1000.0),
]


def after_midnight(seconds):
    return MIDNIGHT + timedelta(seconds=seconds)


def build_alert_row(seconds, code, severity=None, asset="A"):
    return (
        asset,
        None if seconds is None else after_midnight(seconds),
        None,
        None,
        code,
        severity,
    )


def sample(seconds, asset="A", **readings):
    return {"asset": asset, "ts": after_midnight(seconds), **readings}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, *columns, **tables):
        rows = collect_sorted_rows(
            QUERIES[query_name](spark, write_input_tables(tmp_path, **tables)), *columns
        )
        assert len(rows) == len(set(rows))
        return set(rows)

    return run_query


def test_follow_up_alerts_match_from_1_to_600_seconds_later(run):
    alerts = [
        *(
            build_alert_row(-300, "X"),
            build_alert_row(-300, "X", "High"),
            build_alert_row(300, "Y"),
        ),
        *(
            build_alert_row(0, "X", asset="B"),
            build_alert_row(601, "Y", asset="B"),
            build_alert_row(0, "Z", asset="B"),
        ),
        *(
            build_alert_row(-1, "X", asset="C"),
            build_alert_row(0, "Y", asset="C"),
            build_alert_row(9, "Y", asset="C"),
        ),
        build_alert_row(0, "X", asset="D"),
    ]
    assert run("alert_followers", stored_alerts=alerts) == {
        ("X", "Y", 2, 0.5, 300.5, 2)
    }


def test_association_rule_requires_3_daily_baskets_and_50_percent_confidence(run):
    alerts = [build_alert_row(0, code, asset=asset) for asset in "ABC" for code in "XY"]
    alerts += [build_alert_row(-1, "X", asset=asset) for asset in "DEF"]
    alerts += [build_alert_row(0, "Y", asset=asset) for asset in "DEFG"]
    alerts += [build_alert_row(0, "Z", asset=asset) for asset in "AB"]
    alerts += [build_alert_row(0, "W", asset=asset) for asset in "HIJK"]
    assert run("alert_association_rules", stored_alerts=alerts) == {
        ("X", None, "Y", 3, 0.5, 1.0)
    }


def test_episode_spans_midnight_and_gaps_up_to_1800_seconds(run):
    alerts = [
        build_alert_row(-900, "X", "Low"),
        build_alert_row(-900, "X", "HIGH"),
        build_alert_row(900, "X", "Medium"),
    ]
    alerts += [build_alert_row(2701, "X"), build_alert_row(None, "X", "High")]
    assert run("alert_episodes", stored_alerts=alerts) == {
        ("A", "X", after_midnight(-900), after_midnight(900), 3, "Medium"),
        ("A", "X", after_midnight(2701), after_midnight(2701), 1, None),
    }


def test_asof_join_attaches_entire_latest_sample_within_one_hour(run):
    samples = [sample(-1900, load_pct=1.0, rpm=1.0), sample(-1800, rpm=2.0)]
    alerts = [
        build_alert_row(s, str(s)) for s in (-1901, -1801, -1800, 1800, 1801, None)
    ]
    tables = {"engine_history": samples, "stored_alerts": alerts}
    assert run("alerts_with_readings", "code", "load_pct", "rpm", **tables) == {
        ("-1901", None, None),
        ("-1801", 1, 1),
        ("-1800", None, 2),
        ("1800", None, 2),
        ("1801", None, None),
        ("None", None, None),
    }


def test_six_hour_alert_lookback_includes_start_and_excludes_end(run):
    loads = {-18_001: 1.0, -18_000: 10.0, 3599: 30.0, 3600: 99.0}
    samples = [sample(seconds, load_pct=load) for seconds, load in loads.items()]
    samples.append(sample(0, exh_l=400.0, exh_r=425.0))
    alerts = [
        build_alert_row(3600, "X", "High"),
        build_alert_row(3600, "Y", "HIGH"),
        build_alert_row(0, "Z", "High", "B"),
    ]
    assert run(
        "readings_before_alerts", engine_history=samples, stored_alerts=alerts
    ) == {
        ("A", after_midnight(3600), "X", 3, 20, None, None, 25),
        ("B", after_midnight(0), "Z", 0, None, None, None, None),
    }


def test_spike_requires_20_prior_readings_in_load_band_regardless_of_age(run):
    def build_series(asset, prior_count, last_load):
        baseline = {"rpm": 1.0, "load_pct": 50.0, "batt": 24.0}
        daily_samples = [
            sample(-86_400 * n, asset, **baseline) for n in range(prior_count)
        ]
        return [
            *daily_samples,
            sample(1, asset, rpm=1.0, load_pct=last_load, batt=25.0),
        ]

    samples = (
        build_series("A", 20, 59.9)
        + build_series("B", 19, 50.0)
        + build_series("C", 20, 60.0)
    )
    assert run("rolling_spikes", engine_history=samples) == {
        ("A", after_midnight(1), "batt", 25, 24, 0)
    }


def test_flags_stuck_sensor_after_12_equal_readings_ignoring_stops_and_nulls(run):
    samples = [
        sample(10 * n, rpm=100.0 + n, batt=24.0, boost=float(n > -6))
        for n in range(-6, 6)
    ]
    samples += [sample(1, rpm=0.0, batt=0.0, boost=1.0), sample(2, rpm=1.0)]
    actual = run("stuck_sensors", engine_history=samples)
    assert actual == {("A", "batt", after_midnight(-60), after_midnight(50), 24, 12)}


def test_interpolates_gaps_up_to_one_hour(run):
    samples = [
        sample(-1800, rpm=0.0),
        sample(-5),
        sample(1800, rpm=400.0),
        sample(5401, rpm=9.0),
    ]
    actual = run(
        "resample_readings", "grid_ts", "reading", "is_measured", engine_history=samples
    )
    assert actual == {
        (after_midnight(900 * n - 1800), 100 * n, n in (0, 4)) for n in range(5)
    }


def test_drift_streak_ends_at_missing_month_and_stays_open_in_latest_month(run):
    monthly_voltages = {
        1: 130.0,
        2: 130.0,
        4: 130.0,
        5: 100.0,
        6: 70.0,
        7: 70.0,
        8: 70.0,
    }
    samples = [
        {"asset": "A", "ts": parse_ts(f"2024-0{m}-01"), "batt": v}
        for m, v in monthly_voltages.items()
    ]
    assert run("drift_streaks", engine_history=samples) == {
        ("A", "batt", date(2024, 1, 1), date(2024, 2, 1), "above", 2, False),
        ("A", "batt", date(2024, 6, 1), date(2024, 8, 1), "below", 3, True),
    }


def build_ten_hour_day_samples(asset, day):
    smh_by_hour = {"00": 890.0, "10": 900.0}
    return [
        {"asset": asset, "ts": parse_ts(f"{day} {h}:00"), "smh": smh}
        for h, smh in smh_by_hour.items()
    ]


def test_services_recur_through_year_end(run):
    # 100 operating hours remain, so services are due 10 and 110 days after the last sample.
    actual = run(
        "service_workload_calendar",
        engine_history=build_ten_hour_day_samples("A", "2025-09-12")
        + build_ten_hour_day_samples("B", "2025-09-13"),
        asset_registry=[(1, "A", "V12"), (2, "B", "V12")],
        service_plans=MAINTENANCE_PLANS[:1],
    )
    assert actual == {
        (date(2025, 9, 1), 1, "V12", "Oil", 2, 2),
        (date(2025, 12, 1), 1, "V12", "Oil", 1, 1),
    }


def test_overview_selects_first_tied_service_and_counts_alerts_under_30_days_old(run):
    lookback_seconds = 30 * 86_400
    actual = run(
        "fleet_health_overview",
        engine_history=[
            *build_ten_hour_day_samples("A", "2024-09-12"),
            {"asset": "A", "ts": parse_ts("2024-08-31 23:59:59"), "batt": 20.0},
            {"asset": "A", "ts": parse_ts("2024-09-01"), "batt": 30.0},
        ],
        stored_alerts=[
            build_alert_row(0, "X", "High"),
            build_alert_row(1, "X", "High"),
            build_alert_row(lookback_seconds, "X", "Low", "C"),
        ],
        asset_registry=[
            (2, "A", "L6"),
            (1, "A", "V12"),
            (3, "B", None),
            (4, None, "V12"),
        ],
        service_plans=MAINTENANCE_PLANS,
    )
    assert actual == {
        (
            "A",
            "V12",
            parse_ts("2024-09-12 10:00"),
            date(2024, 9, 22),
            "Oil",
            "smh",
            1,
            1,
        ),
        ("B", None, None, None, None, None, 0, 0),
    }


def test_replay_applies_retention_before_each_export_even_without_valid_rows(run):
    def build_export(export_id, *days):
        lines = [[f"{day} 00:00:00", "1"] for day in days]
        return build_log_rows(
            "ENG00001.csv", ["Sample Time", "RPM"], *lines, export_id=export_id
        )

    # The retention cutoff is 4 April, 180 days before 1 October.
    timestamps = [parse_ts("2024-04-04"), parse_ts("2024-04-03 23:59:59"), None]
    exports = (
        build_export(1, "2024-10-01")
        + build_export(2, "2024-10-01", "2020-01-01")
        + build_export(3, "never")
    )
    actual = run(
        "replay_exports",
        "ts",
        "export_id",
        engine_history=[("OLD", ts) for ts in timestamps],
        log_rows=exports,
        asset_registry=REGISTRY,
    )
    assert actual == {(parse_ts("2024-04-04"), None), (parse_ts("2024-10-01"), 2)}


def test_channel_changes_compare_only_last_log_of_consecutive_exports(run):
    def build_log(export_id, file_seq, *headers):
        return build_log_rows(
            "ENG00001.csv", list(headers), [], export_id=export_id, file_seq=file_seq
        )

    actual = run(
        "channel_changes",
        log_rows=build_log(1, 1, "Load", "RPM")
        + build_log(9000, 1, "RPM")
        + build_log(9000, 2, "SMH", "Carga"),
        asset_rules=[(1, "rename", "ENG00001", "Carga", "load_pct")],
        asset_registry=REGISTRY,
    )
    assert actual == {
        ("ENG00001", 9000, "load_pct", 1, "renamed", "Load", "Carga"),
        ("ENG00001", 9000, "rpm", 1, "removed", "RPM", None),
        ("ENG00001", 9000, "smh", 1, "added", None, "SMH"),
    }


def test_assigns_first_matching_outcome_to_each_log_line(run):
    headers = ["Sample Time", "RPM"]
    line = ["3/9/24 1:00", "1"]
    rows = [
        *build_log_rows(
            "ENG00001.csv", headers, line, line, ["never", "junk"], ["never", "1"]
        ),
        *build_log_rows("STRANGER.csv", headers, ["never"], file_seq=2),
        *build_log_rows("log.csv", headers, line, file_seq=3),
        *build_log_rows("ENG00001.csv", headers, line, export_id=2),
    ]
    rejected = {
        (1, outcome, 1)
        for outcome in ("empty", "bad_time", "unregistered", "no_serial")
    }
    actual = run("log_row_accounting", log_rows=rows, asset_registry=REGISTRY)
    assert actual == {(1, "replaced", 2), (2, "kept", 1), *rejected}
