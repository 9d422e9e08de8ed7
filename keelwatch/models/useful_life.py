"""Estimate each engine's remaining useful life, the expected time until it needs repair.

Two horizons are estimated, and the shorter one is used:

* drift: the time until the first parameter with a load-adjusted trend since the latest service
  exceeds its tolerance;
* alerts: the expected time until a severe alert, given the risk predicted from the engine's latest
  readings and alerts.

Both assume that current operating conditions continue. They are meant for ranking the engines that
need attention soon; a long horizon only means that no problem has been detected yet.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch import scratch
from keelwatch.functions.clock import day_of
from keelwatch.functions.engine import DRIFT_TOLERANCE, is_running
from keelwatch.models.risk import HORIZON_DAYS, RiskModel, build_risk_examples
from keelwatch.operators.registry import get_engine_models
from keelwatch.operators.relational import first_per_key, unpivot_readings
from keelwatch.operators.trends import prepare_trend_samples

# Parameters that indicate wear rather than duty cycle or weather.
WEAR_PARAMETERS = (
    "coolant_temp",
    "exh_l",
    "exh_r",
    "fuel_press",
    "oil_press",
    "oil_temp",
)

# Minimum days of data and minimum slope t-statistic for a drift to be significant.
_MIN_DAYS, _MIN_T_VALUE = 8, 3.0


def _aggregate_engine_days(
    history: DataFrame, service_records: DataFrame, recent_days: int
) -> DataFrame:
    """Compute run hours, mean readings and a recency flag per asset and day with samples."""
    hours = F.max("smh") - F.min("smh")
    means = [
        F.avg(F.when(is_running(), F.col(c))).alias(c)
        for c in ("load_pct", *WEAR_PARAMETERS)
    ]
    services = service_records.select(
        "asset", F.col("service_date").alias("day")
    ).distinct()
    is_service = F.col("is_service").isNotNull()
    day = F.col("day")
    asset_window = Window.partitionBy("asset")
    last_service = F.max(F.when(is_service & (day <= F.col("as_of")), day)).over(
        asset_window
    )
    return (
        prepare_trend_samples(history)
        .groupBy("asset", day_of("ts").alias("day"))
        .agg(F.when(hours <= 24, hours).alias("hours"), *means)
        .unionByName(
            services.withColumn("is_service", F.lit(True)), allowMissingColumns=True
        )
        .withColumn("as_of", F.max(F.when(~is_service, day)).over(asset_window))
        .withColumn("last_service", last_service)
        .filter(~is_service)
        .withColumn(
            "is_recent",
            day > F.greatest("last_service", F.date_sub("as_of", recent_days)),
        )
    )


def _estimate_drift_horizons(engine_days: DataFrame, tolerance: float) -> DataFrame:
    """Estimate which drifting parameter of each asset will exceed the tolerance first, and when."""
    keys = ["asset", "day", "as_of", "is_recent", "load_pct"]
    readings = unpivot_readings(
        engine_days.dropna(subset="load_pct"), keys, WEAR_PARAMETERS, "parameter"
    )
    window = Window.partitionBy("asset", "parameter")
    baseline = F.avg("reading").over(window)
    load_slope = F.zeroifnull(F.regr_slope("reading", "load_pct").over(window))
    expected = baseline + load_slope * (
        F.col("load_pct") - F.avg("load_pct").over(window)
    )
    trends = (
        readings.withColumn(
            "excess", F.try_divide(F.col("reading") - expected, F.abs(baseline))
        )
        .filter("is_recent")
        .withColumn("age", F.datediff("day", "as_of"))
        .groupBy("asset", "parameter")
        .agg(
            F.count("excess").alias("n"),
            F.regr_intercept("excess", "age").alias("now"),
            F.regr_slope("excess", "age").alias("slope"),
            F.regr_r2("excess", "age").alias("r2"),
        )
    )
    n = F.col("n")
    r2 = F.col("r2")
    slope = F.col("slope")
    is_significant = (
        (n >= _MIN_DAYS) & (slope != 0) & (r2 * (n - 2) >= _MIN_T_VALUE**2 * (1 - r2))
    )
    headroom = F.greatest(tolerance - F.signum(slope) * F.col("now"), F.lit(0.0))
    horizons = trends.filter(is_significant).select(
        "asset",
        "parameter",
        F.try_divide(headroom, F.abs(slope)).alias("days_by_drift"),
    )
    return first_per_key(horizons, ["asset"], "days_by_drift", "parameter")


def _estimate_alert_horizons(history: DataFrame, alerts: DataFrame) -> DataFrame:
    """Estimate each asset's expected days until a severe alert from its latest weekly risk."""
    examples = scratch.stage(build_risk_examples(history, alerts), "risk-cases")
    last_day = examples.select(F.max("sample_date")).scalar()
    is_label_known = F.date_add("sample_date", HORIZON_DAYS) <= last_day
    latest = first_per_key(examples, ["asset"], F.desc("sample_date"))
    expected_wait = F.try_divide(F.lit(HORIZON_DAYS), -F.log1p(-F.col("risk")))
    days = (
        F.when(F.col("risk") < 1, expected_wait).otherwise(0.0).alias("days_by_alerts")
    )
    return (
        RiskModel.fit(examples.filter(is_label_known))
        .predict(latest)
        .select("asset", days)
    )


def estimate_useful_life(
    history: DataFrame,
    alerts: DataFrame,
    service_records: DataFrame,
    registry: DataFrame,
    recent_days: int = 90,
    tolerance: float = DRIFT_TOLERANCE,
) -> DataFrame:
    """Return both horizons, their minimum and the limiting factor per registered asset with samples.

    Horizons are measured from ``as_of``, the asset's last day with samples. ``limited_by`` is a
    parameter name or ``alerts``. A horizon is null if there is no evidence to estimate it from, and
    ``remaining_hours`` is null without hour meter readings.
    """
    engine_days = scratch.stage(
        _aggregate_engine_days(history, service_records, recent_days), "engine-days"
    )
    drift_days = F.col("days_by_drift")
    alert_days = F.col("days_by_alerts")
    remaining_days = F.least(drift_days, alert_days)
    limited_by = F.when(remaining_days == drift_days, F.col("parameter")).when(
        remaining_days == alert_days, "alerts"
    )
    return (
        engine_days.groupBy("asset", "as_of", "last_service")
        .agg(F.avg("hours").alias("hours_per_day"))
        .join(get_engine_models(registry), "asset")
        .join(_estimate_alert_horizons(history, alerts), "asset")
        .join(_estimate_drift_horizons(engine_days, tolerance), "asset", "left")
        .select(
            "asset",
            "model",
            "as_of",
            "last_service",
            drift_days,
            alert_days,
            remaining_days.alias("remaining_days"),
            (remaining_days * F.col("hours_per_day")).alias("remaining_hours"),
            limited_by.alias("limited_by"),
        )
    )
