"""Baseline statistics and drift detection for engine health parameters."""

from pyspark.sql import DataFrame, SparkSession

from keelwatch.operators import drift, trends
from keelwatch.plans import reports
from keelwatch.schemas import BASELINE, MONTHLY, STATUS
from keelwatch.sinks.destination import Destination
from keelwatch.sources.tables import FleetTables


def trend_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish all three trend tables and flag months that deviate over 10% from the baseline.

    Returns one row per engine, parameter and month with samples. The baseline is the mean over
    all months. ``status`` is ``above``, ``below``, ``within`` or ``no_data``.
    """
    history = FleetTables(spark, folder)["engine_history"]
    with Destination(spark, output).publishing() as draft:
        reports.publish_trends(draft, history)
    return draft.table("status", STATUS)


def trend_baseline_stats(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the mean, median, standard deviation and count per engine, parameter and load band.

    Bands are ten percentage points wide, and samples with a null load form a null band. Medians are
    exact. A parameter without readings still gets a row, with a count of 0.
    """
    history = FleetTables(spark, folder)["engine_history"]
    with Destination(spark, output).publishing() as draft:
        reports.publish_baseline(draft, history)
    return draft.table("baseline", BASELINE)


def trend_monthly_stats(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the same statistics as ``trend_baseline_stats``, broken down by month."""
    history = FleetTables(spark, folder)["engine_history"]
    with Destination(spark, output).publishing() as draft:
        reports.publish_monthly(draft, history)
    return draft.table("monthly", MONTHLY)


def clipped_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute baselines that are robust to spikes by sigma clipping until no outliers remain.

    An outlier is more than three standard deviations from the mean of the remaining readings.
    ``rounds`` counts the iterations that removed at least one.
    """
    return trends.compute_clipped_statistics(
        FleetTables(spark, folder)["engine_history"]
    )


def approx_baseline_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate baseline medians and normal ranges in a single pass with bounded memory.

    Each percentile is an observed reading, with a relative rank error of at most 0.001.
    """
    return trends.compute_baseline_ranges(FleetTables(spark, folder)["engine_history"])


def approx_model_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each parameter's normal range by model and load band, as a basis for alarm limits.

    The range is the 1st to the 99th percentile across all running engines of the model.
    """
    tables = FleetTables(spark, folder)
    return trends.compute_model_limits(
        tables["engine_history"], tables["asset_registry"]
    )


def load_adjusted_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute load-adjusted monthly drift, so that a duty cycle change is not mistaken for wear.

    ``expected_mean`` is the monthly mean with each sample replaced by the engine's mean for its
    load band. The tolerance is 10% of that value in either direction.
    """
    return drift.drift_at_same_load(FleetTables(spark, folder)["engine_history"])


def trailing_baseline_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each month with the preceding six, so that a fault cannot skew its own baseline.

    The window spans six calendar months, with or without readings. If it has no readings, the
    status is ``no_baseline``. Later months never change an earlier status.
    """
    return drift.drift_from_trailing_baseline(
        FleetTables(spark, folder)["engine_history"]
    )


def drift_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find parameters that stayed above or below baseline for two or more consecutive months.

    A month without samples ends a streak. ``is_open`` marks streaks reaching the engine's latest month.
    """
    history = FleetTables(spark, folder)["engine_history"]
    return drift.find_drift_streaks(
        trends.compute_monthly_status(trends.compute_monthly_totals(history))
    )


def model_peer_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each engine with other engines of the same model at the same load.

    Peers are weighted equally regardless of sample count, and exclude the engine itself.
    """
    tables = FleetTables(spark, folder)
    return drift.compare_with_peers(tables["engine_history"], tables["asset_registry"])


def service_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare readings in the 30 days before each recorded service with the 30 days after.

    Only samples taken while the engine was running are used. The service date is excluded.
    """
    tables = FleetTables(spark, folder)
    return drift.compare_before_after_service(
        tables["engine_history"], tables["service_records"]
    )
