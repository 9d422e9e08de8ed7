"""Queries for engine usage and maintenance forecasting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keelwatch.operators import maintenance, usage
from keelwatch.operators.maintenance import ForecastOptions
from keelwatch.plans.reports import publish_forecast, load_service_book
from keelwatch.queries import inputs
from keelwatch.queries.inputs import RUN_DATE
from keelwatch.schemas import FORECAST
from keelwatch.sinks.destination import Destination
from keelwatch.sources.tables import FleetTables
from keelwatch.sources.workbooks import read_service_workbooks


def daily_counter_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute run hours and fuel usage in litres per engine and day.

    Usage is the counter's daily max minus its min, so resets and jumps are not corrected, and usage
    between one day's last sample and the next day's first is not counted.
    """
    daily_usage = inputs.load_daily_usage(FleetTables(spark, folder))
    return daily_usage.select(
        "asset", "usage_date", "n_samples", "smh_used", "fuel_used"
    )


def asset_usage_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each engine's median daily run hours and litres, with its current counter values.

    Medians cover only days with readings. The current value is the counter's maximum, which differs
    from its latest reading after a reset.
    """
    return usage.compute_usage_profile(
        inputs.load_daily_usage(FleetTables(spark, folder))
    )


def fleet_usage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up run hours and fuel by model and month, with subtotals and a fleet total.

    ``level`` distinguishes subtotals from the null model of unregistered engines. Litres per hour
    are computed only from days that have both counters.
    """
    tables = FleetTables(spark, folder)
    return usage.compute_usage_rollup(
        inputs.load_daily_usage(tables), tables["asset_registry"]
    )


def usage_rate_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest median daily run hours as a predictor of each month's usage rate.

    The prediction uses only days before the month. The actual rate is measured from the engine's
    last reading before the month to its last reading within it.
    """
    return usage.backtest_daily_hours(FleetTables(spark, folder)["engine_history"])


def counter_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect counter decreases and jumps, which distort the forecast.

    Each reading is compared with the previous one, regardless of the gap. A run-hour jump is an
    increase that exceeds the elapsed time by more than one hour.
    """
    return usage.detect_counter_anomalies(FleetTables(spark, folder)["engine_history"])


def fuel_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each engine's fuel counter with its time-integrated fuel rate, by month.

    Only sample intervals of up to one hour are included, each assigned to the month it starts in. A
    ``ratio`` far from 1 indicates a faulty counter or flow meter.
    """
    return usage.reconcile_fuel(FleetTables(spark, folder)["engine_history"])


def service_schedule_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Return each engine's maintenance cycle position, shifted by its last service.

    There is one row per counter. The cycle length is the longest interval in the model's plan, and
    ``cycle_position`` is the counter's usage within the current cycle minus the shift.
    """
    return maintenance.get_cycle_positions(
        inputs.load_cycle_positions(FleetTables(spark, folder))
    )


def forecast_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List registered engines with no forecast for one or both counters, with the reason.

    For ``both`` counters the reason is ``no_telemetry``, ``no_plan`` or ``no_counters``. For a
    single counter it is ``no_usage``, ``no_interval`` or ``bad_service``.
    """
    return maintenance.find_coverage_gaps(
        inputs.load_cycle_positions(FleetTables(spark, folder))
    )


def maintenance_forecast(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish the next due dates of each engine's planned services, by run hours and by fuel.

    A due date is the engine's last reporting date plus the remaining usage divided by its daily
    rate, in whole days. It is null if the counter or interval is unusable, or if the date is
    implausibly far from ``run_date``.
    """
    tables = FleetTables(spark, folder)
    service_book = load_service_book(tables)
    with Destination(spark, output).publishing() as draft:
        publish_forecast(
            draft, tables["engine_history"], service_book, ForecastOptions(run_date)
        )
    return draft.export("forecast")


def maintenance_forecast_corrected(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Forecast services with fractional days and the last-service shift applied in every cycle."""
    options = ForecastOptions(run_date, shift_by_cycle=True, fractional_days=True)
    return inputs.forecast(FleetTables(spark, folder), options).select(
        "asset",
        "plan_id",
        "task",
        "smh_remaining",
        "fuel_remaining",
        "due_by_smh",
        "due_by_fuel",
    )


def forecast_after_uploaded_services(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Preview the forecast with the uploaded service workbooks merged into the service records."""
    tables = FleetTables(spark, folder)
    uploaded_services = read_service_workbooks(tables["export_files"]).rows
    records = maintenance.with_uploaded_services(
        tables["service_records"], uploaded_services
    )
    forecast = inputs.forecast(
        tables.replacing(service_records=records), ForecastOptions(run_date)
    )
    return forecast.to(FORECAST)


def overdue_services(spark: SparkSession, folder: str) -> DataFrame:
    """Find overdue services, which the forecast does not report.

    Each task is measured from the highest run hours at which it was recorded, using its shortest
    interval in the plan.
    """
    tables = FleetTables(spark, folder)
    return maintenance.find_overdue_services(
        tables["engine_history"], load_service_book(tables)
    )


def service_workload_calendar(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Project services due per month to the end of the run year, for parts and crew planning.

    Each task recurs at its run-hour interval from its forecast date, assuming the engine's daily
    rate. Fuel intervals are ignored.
    """
    forecast = inputs.forecast(FleetTables(spark, folder), ForecastOptions(run_date))
    return maintenance.build_workload_calendar(
        forecast, until=date(run_date.year, 12, 31)
    )
