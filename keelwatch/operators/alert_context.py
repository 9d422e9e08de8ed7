"""Enrich alerts with engine operating conditions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.clock import HOUR, month_of
from keelwatch.functions.engine import exhaust_bank_diff
from keelwatch.operators.alerts import is_severe
from keelwatch.operators.timeline import (
    aggregate_around_events,
    join_as_of,
    drop_null_timestamps,
)

# Seconds of context to include before and after a severe alert.
CONTEXT_SECONDS = 900

_CONDITION_AGGREGATES = {
    "n_samples": F.sum,
    "n_loads": F.sum,
    "total_load": F.sum,
    "max_load": F.max,
    "max_coolant_temp": F.max,
    "min_oil_press": F.min,
    "max_exh_diff": F.max,
}


def select_severe_events(alerts: DataFrame) -> DataFrame:
    """Select (asset, ts, code) for timestamped alerts of the highest severity, keeping duplicates."""
    return (
        drop_null_timestamps(alerts).filter(is_severe()).select("asset", "ts", "code")
    )


def select_condition_samples(history: DataFrame) -> DataFrame:
    """Select the load, temperature and pressure measures from timestamped samples."""
    load = F.col("load_pct")
    return drop_null_timestamps(history).select(
        "asset",
        "ts",
        F.lit(1).alias("n_samples"),
        load.isNotNull().cast("int").alias("n_loads"),
        load.alias("total_load"),
        load.alias("max_load"),
        F.col("coolant_temp").alias("max_coolant_temp"),
        F.col("oil_press").alias("min_oil_press"),
        exhaust_bank_diff().alias("max_exh_diff"),
    )


def _aggregate_conditions(
    events: DataFrame, samples: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    return aggregate_around_events(
        events.distinct(), samples, _CONDITION_AGGREGATES, start_offset, end_offset
    ).withColumns(
        {
            "n_samples": F.zeroifnull("n_samples"),
            "mean_load": F.try_divide("total_load", "n_loads"),
        }
    )


def summarize_conditions_before(
    events: DataFrame, samples: DataFrame, lookback: int = 6 * HOUR
) -> DataFrame:
    """Summarize operating conditions in the ``lookback`` seconds before each distinct event."""
    measures = [
        "n_samples",
        "mean_load",
        "max_coolant_temp",
        "min_oil_press",
        "max_exh_diff",
    ]
    return _aggregate_conditions(events, samples, -lookback, -1).select(
        *events.columns, *measures
    )


def summarize_conditions_around(events: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the extreme readings within ``CONTEXT_SECONDS`` of each distinct event."""
    return _aggregate_conditions(
        events, samples, -CONTEXT_SECONDS, CONTEXT_SECONDS
    ).select(
        *events.columns, "n_samples", "max_load", "max_coolant_temp", "min_oil_press"
    )


def with_last_sample(
    alerts: DataFrame, history: DataFrame, max_age: int = HOUR
) -> DataFrame:
    """As-of join each alert to its engine's latest sample within ``max_age`` seconds."""
    columns = ["load_pct", "rpm", "coolant_temp", "oil_press", "smh"]
    return join_as_of(alerts, drop_null_timestamps(history), columns, max_age)


def alerts_per_run_hour(alerts: DataFrame, history: DataFrame) -> DataFrame:
    """Compute alert counts, run hours and alerts per 100 run hours for each asset and month."""
    keys = ["asset", month_of("ts").alias("month")]
    alert_counts = (
        drop_null_timestamps(alerts)
        .groupBy(*keys)
        .agg(F.count("*").alias("n_alerts"), F.count_if(is_severe()).alias("n_high"))
    )
    run_hours = (
        drop_null_timestamps(history)
        .groupBy(*keys)
        .agg((F.max("smh") - F.min("smh")).alias("run_hours"))
    )
    return (
        alert_counts.join(run_hours, ["asset", "month"], "full")
        .fillna(0, ["n_alerts", "n_high"])
        .withColumn(
            "alerts_per_100h", F.try_divide(100 * F.col("n_alerts"), "run_hours")
        )
    )
