"""Compare query results with their reference SQL, where one exists."""

import pytest

from keelwatch.queries import sql
from keelwatch.queries.catalog import QUERIES
from tests.comparing import assert_same_rows, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if sql.has_statement(name)]
MAIN_JOBS = [
    "telemetry_history",
    "alert_history",
    "maintenance_forecast",
    "trend_report",
]
SIZE_CHECKED = [
    "telemetry_history",
    "alert_history",
    "split_multi_engine_logs",
    "history_csv_export",
    "trend_baseline_stats",
    "clipped_baseline",
    "rolling_spikes",
    "stuck_sensors",
    "non_numeric_channels",
    "blocklist_effect",
    "asset_scoped_rule",
]


def check_query(spark, input_dir, name):
    result_df = QUERIES[name](spark, input_dir)
    expected = run_sql(input_dir, sql.load_statement(name))
    assert expected.num_rows > 0
    assert_same_rows(result_df, expected)
    return result_df


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_matches_reference_sql_on_full_fleet(spark, fleet, name):
    check_query(spark, fleet, name)


@pytest.mark.parametrize("name", SIZE_CHECKED)
def test_matches_reference_sql_above_broadcast_threshold(
    spark, awkward_fleet, as_if_huge, name
):
    check_query(spark, awkward_fleet, name)


@pytest.mark.parametrize(
    "name",
    [
        *MAIN_JOBS,
        "fleet_refresh",
        "refresh_each_fleet",
        "identify_uploads",
        "clipped_baseline",
        "history_csv_export",
        "alert_association_rules",
        "berth_areas",
        "exhaust_temp_model",
        "operating_modes",
        "alert_risk_model",
        "stream_telemetry_upsert",
    ],
)
def test_empty_input_returns_empty_result(spark, empty_fleet, name):
    assert QUERIES[name](spark, empty_fleet).collect() == []
