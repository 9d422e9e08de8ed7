"""Reporting jobs that build the maintenance forecast and trend tables from the history."""

from functools import partial

from pyspark.sql import DataFrame

from keelwatch import scratch
from keelwatch.operators import maintenance, trends
from keelwatch.operators.maintenance import ForecastOptions, MaintenanceTables
from keelwatch.operators.trends import TrendOptions
from keelwatch.operators.usage import compute_daily_usage, compute_usage_profile
from keelwatch.session import run_concurrently
from keelwatch.sinks import exports
from keelwatch.sinks.destination import Draft
from keelwatch.sources.tables import FleetTables


def load_service_book(tables: FleetTables) -> MaintenanceTables:
    """Load the fleet's asset registry, service plans and service records."""
    return MaintenanceTables(
        tables["asset_registry"], tables["service_plans"], tables["service_records"]
    )


def _publish(draft: Draft, export: exports.Export, rows: DataFrame) -> None:
    """Write the table before its CSV, so that sampling for the CSV's sort doesn't recompute it."""
    export.write(draft, draft.write_table(export.name, rows.to(export.schema)))


def publish_forecast(
    draft: Draft,
    history: DataFrame,
    maintenance_tables: MaintenanceTables,
    options: ForecastOptions,
) -> None:
    """Write ``forecast`` (table and CSV) and ``forecast_gaps`` from one scan of the history."""
    profile = compute_usage_profile(compute_daily_usage(history))
    cycle_positions = maintenance.compute_cycle_positions(
        profile, maintenance_tables, options.shift_by_cycle
    )
    cycle_positions = scratch.stage(cycle_positions, "cycles")
    forecast = maintenance.compute_due_dates(
        cycle_positions, maintenance_tables.plans, options
    )
    run_concurrently(
        draft.spark,
        lambda: _publish(draft, exports.FORECAST, forecast),
        lambda: draft.write_table(
            "forecast_gaps", maintenance.find_coverage_gaps(cycle_positions)
        ),
    )


def publish_baseline(
    draft: Draft, history: DataFrame, options: TrendOptions = TrendOptions()
) -> None:
    """Write ``baseline`` as a table and as CSV."""
    _publish(
        draft, exports.BASELINE, trends.compute_baseline_statistics(history, options)
    )


def publish_monthly(
    draft: Draft, history: DataFrame, options: TrendOptions = TrendOptions()
) -> None:
    """Write ``monthly`` as a table and as CSV."""
    _publish(
        draft, exports.MONTHLY, trends.compute_monthly_statistics(history, options)
    )


def build_trend_tables(
    history: DataFrame, options: TrendOptions
) -> list[tuple[exports.Export, DataFrame]]:
    """Build the baseline, monthly and status outputs from two scans of the history."""
    stats_df = trends.compute_band_statistics(
        history, [trends.BY_ASSET, trends.BY_MONTH], options
    )
    monthly_df = stats_df.filter("month IS NOT NULL")
    return [
        (exports.BASELINE, stats_df.filter("month IS NULL")),
        (exports.MONTHLY, monthly_df),
        (
            exports.STATUS,
            trends.compute_monthly_status(
                trends.added_up_by_month(monthly_df), options
            ),
        ),
    ]


def publish_trends(
    draft: Draft, history: DataFrame, options: TrendOptions = TrendOptions()
) -> None:
    """Write all three trend outputs from the same snapshot of the history."""
    outputs = build_trend_tables(history, options)
    run_concurrently(
        draft.spark, *(partial(_publish, draft, *output) for output in outputs)
    )
