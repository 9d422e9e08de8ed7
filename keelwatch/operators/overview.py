"""Build the per-asset fleet health overview."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.clock import DAY, seconds_interval
from keelwatch.functions.engine import is_drifting
from keelwatch.operators.alerts import is_severe
from keelwatch.operators.maintenance import (
    ForecastOptions,
    MaintenanceTables,
    forecast_services,
    get_next_services,
)
from keelwatch.operators.registry import get_engine_models
from keelwatch.operators.timeline import max_timestamp_subquery
from keelwatch.operators.trends import compute_monthly_status, compute_monthly_totals
from keelwatch.operators.usage import compute_daily_usage, compute_usage_profile


def count_recent_severe_alerts(alerts: DataFrame, days: int = 30) -> DataFrame:
    """Count severe alerts per asset within ``days`` days of the fleet's latest alert."""
    is_recent = F.col("ts") > max_timestamp_subquery(alerts) - seconds_interval(
        days * DAY
    )
    severe_alerts = alerts.filter(is_severe() & is_recent)
    return severe_alerts.groupBy("asset").agg(F.count("*").alias("n_high_alerts"))


def count_drifting_parameters(history: DataFrame) -> DataFrame:
    """Count each asset's parameters whose latest monthly status indicates drift."""
    return (
        compute_monthly_status(compute_monthly_totals(history))
        .groupBy("asset", "parameter")
        .agg(F.max_by(is_drifting(F.col("status")), "month").alias("is_drifting"))
        .groupBy("asset")
        .agg(F.count_if("is_drifting").alias("n_drifting"))
    )


def build_health_overview(
    history: DataFrame,
    alerts: DataFrame,
    tables: MaintenanceTables,
    options: ForecastOptions,
) -> DataFrame:
    """Summarise each registered asset's last contact, next service, drift and severe alerts."""
    forecast = forecast_services(
        compute_usage_profile(compute_daily_usage(history)), tables, options
    )
    return (
        get_engine_models(tables.registry)
        .join(
            history.groupBy("asset").agg(F.max("ts").alias("last_ts")), "asset", "left"
        )
        .join(get_next_services(forecast), "asset", "left")
        .join(count_drifting_parameters(history), "asset", "left")
        .join(count_recent_severe_alerts(alerts), "asset", "left")
        .fillna(0, ["n_drifting", "n_high_alerts"])
    )
