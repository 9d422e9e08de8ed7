"""Pipeline steps that build the trend report from the telemetry history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.channels import TREND_PARAMETERS
from keelwatch.functions.clock import day_of
from keelwatch.functions.engine import band_label
from keelwatch.operators import trends
from keelwatch.operators.maintenance import ForecastOptions
from keelwatch.operators.relational import unpivot_readings
from keelwatch.plans import reports
from keelwatch.plans.refresh import summarize_exports
from keelwatch.queries.inputs import RUN_DATE
from keelwatch.sinks import exports
from keelwatch.sinks.destination import Destination
from keelwatch.sources.tables import FleetTables


def _load_trend_samples(spark: SparkSession, folder: str) -> DataFrame:
    return trends.prepare_trend_samples(FleetTables(spark, folder)["engine_history"])


def calendar_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each timestamped sample to a calendar day and month."""
    return _load_trend_samples(spark, folder).select(
        "asset", "ts", day_of("ts").alias("day"), "month"
    )


def load_band(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each timestamped sample to a load band."""
    band = band_label(F.col("band_low")).alias("load_band")
    return _load_trend_samples(spark, folder).select("asset", "ts", "load_pct", band)


def stack_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the readings of the twelve trend parameters to long format."""
    return unpivot_readings(
        _load_trend_samples(spark, folder),
        ["asset", "ts"],
        TREND_PARAMETERS,
        "parameter",
    )


def baseline_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute baseline statistics per load band, without publishing them."""
    return trends.compute_baseline_statistics(
        FleetTables(spark, folder)["engine_history"]
    )


def monthly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute statistics per month and load band, without publishing them."""
    return trends.compute_monthly_statistics(
        FleetTables(spark, folder)["engine_history"]
    )


def weighted_baseline_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each parameter's baseline as the count-weighted average of its load band means."""
    totals = trends.compute_parameter_totals(
        _load_trend_samples(spark, folder), trends.BY_ASSET
    )
    return totals.select(
        "asset", "parameter", F.try_divide("total", "n").alias("baseline_mean")
    )


def weighted_monthly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count-weighted average of each parameter's load band means per month."""
    totals = trends.compute_parameter_totals(
        _load_trend_samples(spark, folder), trends.BY_MONTH
    )
    return totals.withColumn("monthly_mean", F.try_divide("total", "n")).drop(
        "total", "n"
    )


def join_month_to_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each monthly mean with its baseline mean."""
    return drift_status(spark, folder).drop("status")


def drift_status(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly drift status, without publishing it."""
    return trends.compute_monthly_status(
        trends.compute_monthly_totals(FleetTables(spark, folder)["engine_history"])
    )


def sort_trend_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly statistics in CSV output order, with bands sorted lexicographically."""
    return exports.MONTHLY.arranged(monthly_stats(spark, folder))


def sink_report_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the forecast and trends for the stored history and return an export summary."""
    tables = FleetTables(spark, folder)
    history = tables["engine_history"]
    service_book = reports.load_service_book(tables)
    with Destination(spark, output).publishing() as draft:
        reports.publish_forecast(
            draft, history, service_book, ForecastOptions(RUN_DATE)
        )
        reports.publish_trends(draft, history)
    return summarize_exports(draft).drop("first_ts", "last_ts")
