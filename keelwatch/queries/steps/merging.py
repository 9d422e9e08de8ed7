"""Pipeline steps that merge clean samples into the history and publish it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch import scratch
from keelwatch.operators import history
from keelwatch.operators.derived import attach_channel, with_exhaust_diff
from keelwatch.operators.usage import derive_fuel_rate_from_counter
from keelwatch.plans.refresh import summarize_exports
from keelwatch.plans.telemetry import export_history
from keelwatch.queries import inputs
from keelwatch.schemas import TELEMETRY
from keelwatch.sinks import exports
from keelwatch.sinks.destination import Destination
from keelwatch.sources.tables import FleetTables

_SAMPLE_COLUMNS = (*TELEMETRY.names, "cyl_spread", "export_id")


def retain_recent_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored rows within the retention window, which take part in the merge."""
    return history.retain_recent(FleetTables(spark, folder)["engine_history"])


def union_evolving_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Union stored rows and new samples under a common schema, before deduplication."""
    tables = FleetTables(spark, folder)
    combined = history.union_with_schema_evolution(
        tables["engine_history"], inputs.load_clean_samples(tables)
    )
    return combined.select(*_SAMPLE_COLUMNS)


def dedupe_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate new samples to one per engine and second, keeping the source export ID."""
    return inputs.load_latest_samples(FleetTables(spark, folder)).select(
        *_SAMPLE_COLUMNS
    )


def append_or_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Count each engine's rows after an append and after a rebuild, to show what a rebuild drops."""
    tables = FleetTables(spark, folder)
    samples = scratch.stage(inputs.load_clean_samples(tables), "samples")
    merged = history.upsert_samples(
        history.retain_recent(tables["engine_history"]), samples
    )
    return merged.groupBy("asset").agg(
        F.count("*").alias("n_if_appended"), F.count("export_id").alias("n_if_rebuilt")
    )


def exhaust_bank_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored sample's left and right exhaust temperatures and their difference."""
    stored_samples = with_exhaust_diff(FleetTables(spark, folder)["engine_history"])
    return stored_samples.select("asset", "ts", "exh_l", "exh_r", "exh_diff")


def attach_derived_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored sample's fuel rate, filling nulls from fuel counter deltas."""
    stored_samples = FleetTables(spark, folder)["engine_history"]
    rates = stored_samples.select("asset", "ts", "fuel_rate")
    return attach_channel(
        rates, "fuel_rate", derive_fuel_rate_from_counter(stored_samples)
    )


def sort_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored history in the column and row order of the CSV output."""
    return exports.format_history_for_export(
        with_exhaust_diff(FleetTables(spark, folder)["engine_history"])
    )


def sink_history_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the stored telemetry and alerts as CSV and return a per-engine export summary."""
    tables = FleetTables(spark, folder)
    with Destination(spark, output).publishing() as draft:
        export_history(draft, with_exhaust_diff(tables["engine_history"]))
        exports.ALERTS.write(draft, tables["stored_alerts"])
    return summarize_exports(draft)
