"""Pipeline steps that forecast maintenance due dates from usage counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.operators import maintenance
from keelwatch.operators.registry import get_engine_models
from keelwatch.plans.reports import load_service_book
from keelwatch.queries import inputs
from keelwatch.queries.maintenance import asset_usage_profile, service_schedule_shift
from keelwatch.schemas import FORECAST
from keelwatch.sources.tables import FleetTables


def _select_forecast_columns(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    return inputs.forecast(FleetTables(spark, folder)).select(
        "asset", "plan_id", *columns
    )


def median_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each engine's median daily operating hours and fuel consumption in litres."""
    return asset_usage_profile(spark, folder).select(
        "asset", "smh_by_day", "fuel_by_day"
    )


def latest_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each engine's maximum counter values and latest timestamp."""
    return asset_usage_profile(spark, folder).select(
        "asset", "last_smh", "last_fuel", "last_ts"
    )


def plan_cycle_length(spark: SparkSession, folder: str) -> DataFrame:
    """Return each registered engine's maintenance cycle length in hours and litres."""
    tables = FleetTables(spark, folder)
    cycle_lengths = maintenance.compute_cycle_lengths(tables["service_plans"])
    engines = get_engine_models(tables["asset_registry"])
    return engines.join(cycle_lengths, "model").select("asset", "model", "longest.*")


def first_record_per_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Return the record selected as each engine's last service."""
    return maintenance.get_last_services(FleetTables(spark, folder)["service_records"])


def lookup_last_service(spark: SparkSession, folder: str) -> DataFrame:
    """Return each registered engine's last service with the planned intervals for that task."""
    engines = maintenance.get_assets_with_last_service(
        load_service_book(FleetTables(spark, folder))
    )
    return engines.select("asset", "model", "task", "service.*", "task_done.*")


def completed_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of completed maintenance cycles per engine and counter."""
    return service_schedule_shift(spark, folder).select("asset", "counter", "cycles")


def estimate_service_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Return each counter's value at the last service, as recorded or estimated from the date."""
    return service_schedule_shift(spark, folder).select(
        "asset", "counter", "service_reading"
    )


def schedule_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the schedule offset caused by the last service, per engine and counter."""
    return service_schedule_shift(spark, folder).select("asset", "counter", "shift")


def expand_maintenance_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each engine in the forecast to one row per task in its model's maintenance plan."""
    return _select_forecast_columns(
        spark, folder, "model", "task", "target_smh", "target_fuel"
    )


def usage_until_service(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hours and litres remaining until each task is due."""
    return _select_forecast_columns(spark, folder, "smh_remaining", "fuel_remaining")


def project_due_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days from the last sample until each task is due, and the projected due dates."""
    return _select_forecast_columns(
        spark, folder, "smh_days", "fuel_days", "due_by_smh", "due_by_fuel"
    )


def null_implausible_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Flag due dates that were set to null for being implausibly far from the run date."""
    withheld_flags = [
        (
            F.col(f"{counter}_days").isNotNull() & F.col(f"due_by_{counter}").isNull()
        ).alias(f"{counter}_withheld")
        for counter in ("smh", "fuel")
    ]
    return project_due_date(spark, folder).select("asset", "plan_id", *withheld_flags)


def combine_due_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each task's hours-based and fuel-based due dates."""
    return _select_forecast_columns(spark, folder, "due_by_smh", "due_by_fuel")


def stack_asset_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fleet-wide forecast in its declared schema, without publishing it."""
    return inputs.forecast(FleetTables(spark, folder)).to(FORECAST)
