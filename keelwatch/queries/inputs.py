"""Intermediate datasets shared by multiple queries."""

from datetime import date

from pyspark.sql import DataFrame

from keelwatch import scratch
from keelwatch.operators import log_quality, maintenance, samples, usage
from keelwatch.operators.layouts import RawLogs
from keelwatch.operators.maintenance import ForecastOptions
from keelwatch.plans.reports import load_service_book
from keelwatch.plans.telemetry import resolve_fleet_layouts, parse_logs
from keelwatch.sources.tables import FleetTables

# A fixed default run date keeps the built-in forecasts deterministic.
RUN_DATE = date(2025, 1, 1)


def load_raw_logs(tables: FleetTables) -> RawLogs:
    """Load the unpacked logs."""
    return RawLogs.from_rows(tables["log_rows"])


def load_layouts(tables: FleetTables) -> DataFrame:
    """Resolve the layouts of the unpacked logs."""
    return resolve_fleet_layouts(load_raw_logs(tables), tables)


def load_mapped_cells(tables: FleetTables) -> DataFrame:
    """Return the cells of the unpacked logs that are mapped to a channel."""
    return log_quality.explode_mapped_cells(
        load_raw_logs(tables).lines, scratch.stage(load_layouts(tables), "layouts")
    )


def load_parsed_lines(tables: FleetTables) -> DataFrame:
    """Parse the unpacked log lines into typed rows, with a rejection reason where applicable."""
    return parse_logs(load_raw_logs(tables), tables)[0]


def load_clean_samples(tables: FleetTables) -> DataFrame:
    """Return the clean samples from the unpacked logs, including duplicates."""
    return samples.get_clean_samples(load_parsed_lines(tables))


def load_latest_samples(tables: FleetTables) -> DataFrame:
    """Return clean samples deduplicated by asset and second, keeping the last to arrive."""
    return samples.latest_samples(load_clean_samples(tables))


def load_samples_with_extras(tables: FleetTables) -> DataFrame:
    """Return the latest samples for assets with a profile, without parsing other assets' cells."""
    profiles = tables["asset_rules"].filter("kind = 'profile'")
    profiled_assets = tables["asset_registry"].join(profiles, "asset", "left_semi")
    return load_latest_samples(tables.replacing(asset_registry=profiled_assets))


def load_daily_usage(tables: FleetTables) -> DataFrame:
    """Aggregate the stored history's counters by asset and day."""
    return usage.compute_daily_usage(tables["engine_history"])


def load_cycle_positions(tables: FleetTables) -> DataFrame:
    """Compute each registered asset's position in its maintenance cycles."""
    return maintenance.compute_cycle_positions(
        usage.compute_usage_profile(load_daily_usage(tables)), load_service_book(tables)
    )


def forecast(
    tables: FleetTables, options: ForecastOptions = ForecastOptions(RUN_DATE)
) -> DataFrame:
    """Forecast services from the stored history, keeping all intermediate columns."""
    usage_profile = usage.compute_usage_profile(load_daily_usage(tables))
    return maintenance.forecast_services(
        usage_profile, load_service_book(tables), options
    )
