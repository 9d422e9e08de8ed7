"""Tests for the maintenance forecast, using hand-calculated expected values."""

from datetime import date

import pytest

from keelwatch.operators import maintenance
from keelwatch.operators.maintenance import ForecastOptions, MaintenanceTables
from keelwatch.operators.usage import compute_daily_usage, compute_usage_profile
from keelwatch.queries.maintenance import forecast_after_uploaded_services
from tests.builders import (
    parse_ts,
    collect_sorted_rows,
    table,
    build_workbook,
    write_input_tables,
)

MAINTENANCE_PLANS = [
    (1, "V12", "PM1", "Preventive", 250.0, 10_000.0),
    (2, "V12", "PM2", "Preventive", 1_000.0, 40_000.0),
    (3, "V12", "OVERHAUL", "Overhaul", 10_000.0, 400_000.0),
]
# Three days with a median daily usage of 10 hours and 400 litres, ending at 1130 hours.
METER_READINGS = {
    "2024-03-01 06:00": (-30, 50_000.0),
    "2024-03-01 18:00": (-22, 50_300.0),
    "2024-03-02 06:00": (-22, 50_300.0),
    "2024-03-02 18:00": (-12, 50_700.0),
    "2024-03-03 06:00": (-12, 50_700.0),
    "2024-03-03 18:00": (0, 51_200.0),
}
# Each engine's latest hour meter reading and a scale factor for the daily hours above.
ENGINES = {
    "plain": (1130.0, 1),
    "serviced": (1130.0, 1),
    "dated": (1130.0, 1),
    "second cycle": (11_130.0, 1),
    "ahead": (1130.0, 1),
    "exact": (1250.0, 1),
    "idle": (1130.0, 0.025),
    "stopped": (1130.0, 0),
    "unplanned": (1130.0, 1),
}
SERVICES = [
    (1, "serviced", "PM1", 1020.0),
    (2, "serviced", "PM2", 1100.0, None, date(2024, 3, 1)),
    (3, "dated", "PM1", None, None, date(2024, 2, 27)),
    (4, "second cycle", "PM1", 11_020.0),
    (5, "ahead", "PM1", 1410.0),
    (6, "unplanned", "Paint", 1000.0),
]
SAMPLES = [
    {
        "asset": asset,
        "ts": parse_ts(ts),
        "smh": latest_smh + usage_factor * hours,
        "total_fuel": litres,
    }
    for asset, (latest_smh, usage_factor) in ENGINES.items()
    for ts, (hours, litres) in METER_READINGS.items()
]
REGISTRY = [
    (entry_id, asset, "V12") for entry_id, asset in enumerate([*ENGINES, "silent"])
]


@pytest.fixture(scope="module")
def profile_and_book(spark):
    maintenance_tables = MaintenanceTables(
        table(spark, "asset_registry", REGISTRY),
        table(spark, "service_plans", MAINTENANCE_PLANS),
        table(spark, "service_records", SERVICES),
    )
    return (
        compute_usage_profile(
            compute_daily_usage(table(spark, "engine_history", SAMPLES))
        ),
        maintenance_tables,
    )


def forecast(forecast_inputs, **options):
    forecast_df = maintenance.forecast_services(
        *forecast_inputs, ForecastOptions(date(2024, 3, 4), **options)
    )
    return {(row.asset, row.task): row for row in forecast_df.collect()}


def test_due_dates_with_default_options(profile_and_book):
    forecasts = forecast(profile_and_book)
    assert (
        forecasts["plain", "PM1"].smh_by_day,
        forecasts["plain", "PM1"].fuel_by_day,
    ) == (10, 400)
    assert forecasts["plain", "PM1"].due_by_smh == date(2024, 3, 15)
    assert forecasts["plain", "PM2"].due_by_smh == date(2024, 5, 29)
    assert forecasts["plain", "PM1"].due_by_fuel == date(2024, 3, 25)
    assert forecasts["serviced", "PM1"].due_by_smh == date(2024, 3, 17)
    assert forecasts["dated", "PM1"].smh_remaining == 192.5
    assert forecasts["dated", "PM1"].due_by_smh == date(2024, 3, 22)
    assert forecasts["second cycle", "PM1"].due_by_smh == date(2024, 3, 15)
    assert forecasts["ahead", "PM1"].due_by_smh == date(2024, 3, 31)
    assert forecasts["exact", "PM1"].due_by_smh == date(2024, 3, 28)
    assert forecasts["idle", "OVERHAUL"].due_by_smh is None


def test_correction_options_apply_independently(profile_and_book):
    shifted_forecasts = forecast(profile_and_book, shift_by_cycle=True)
    assert shifted_forecasts["second cycle", "PM1"].due_by_smh == date(2024, 3, 17)
    assert shifted_forecasts["dated", "PM1"].due_by_smh == date(2024, 3, 22)
    fractional_forecasts = forecast(profile_and_book, fractional_days=True)
    assert fractional_forecasts["second cycle", "PM1"].due_by_smh == date(2024, 3, 15)
    assert fractional_forecasts["dated", "PM1"].due_by_smh == date(2024, 3, 23)


def test_coverage_gaps_include_a_reason(profile_and_book):
    gaps_df = maintenance.find_coverage_gaps(
        maintenance.compute_cycle_positions(*profile_and_book)
    )
    assert collect_sorted_rows(gaps_df.filter("counter != 'total_fuel'")) == [
        ("silent", "both", "no_telemetry"),
        ("stopped", "smh", "no_usage"),
        ("unplanned", "smh", "bad_service"),
    ]


def test_latest_uploaded_service_overrides_stored_records(spark, tmp_path):
    def build_upload(export_id, *hours):
        rows = [
            ["SN", "Maintenance Name", "Run Hours"],
            *(["ahead", "PM1", h] for h in hours),
        ]
        return (
            -export_id,
            export_id,
            "services",
            "services.xlsx",
            build_workbook({"By SN": rows}),
        )

    input_dir = write_input_tables(
        tmp_path,
        engine_history=SAMPLES,
        asset_registry=REGISTRY,
        service_plans=MAINTENANCE_PLANS,
        service_records=SERVICES,
        export_files=[build_upload(1, 500), build_upload(2, 1120, 600)],
    )
    forecast_df = forecast_after_uploaded_services(spark, input_dir).filter(
        "task = 'PM1'"
    )
    due_dates = dict(collect_sorted_rows(forecast_df, "asset", "due_by_smh"))
    assert (due_dates["ahead"], due_dates["serviced"]) == (
        date(2024, 3, 27),
        date(2024, 3, 17),
    )
