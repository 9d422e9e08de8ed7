"""Drift analyses. Each pre-aggregates the samples and compares only the aggregates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.channels import TREND_PARAMETERS
from keelwatch.functions.clock import day_of
from keelwatch.functions.engine import (
    DRIFT_TOLERANCE,
    drift_status,
    is_drifting,
    is_running,
)
from keelwatch.operators.registry import get_engine_models
from keelwatch.operators.relational import aggregate_per_column
from keelwatch.operators.trends import (
    get_samples_with_load,
    compute_monthly_totals,
    compute_parameter_totals,
    pooled_mean,
    prepare_trend_samples,
)


def _month_index() -> Column:
    return F.year("month") * 12 + F.month("month")


def drift_at_same_load(
    history: DataFrame, tolerance: float = DRIFT_TOLERANCE
) -> DataFrame:
    """Compare each monthly mean with the asset's baseline, weighted by that month's load mix."""
    band_totals = compute_parameter_totals(
        get_samples_with_load(history), ["asset", "month", "band_low"]
    )
    status = drift_status(
        F.col("monthly_mean"), F.col("expected_mean"), tolerance, symmetric=True
    )
    return (
        band_totals.filter(F.col("n") > 0)
        .repartition("asset", "parameter")
        .withColumn(
            "usual", pooled_mean(Window.partitionBy("asset", "parameter", "band_low"))
        )
        .groupBy("asset", "month", "parameter")
        .agg(
            F.sum("n").alias("n"),
            (F.sum("total") / F.sum("n")).alias("monthly_mean"),
            (F.sum(F.col("usual") * F.col("n")) / F.sum("n")).alias("expected_mean"),
        )
        .withColumn("status", status)
    )


def drift_from_trailing_baseline(
    history: DataFrame, months: int = 6, tolerance: float = DRIFT_TOLERANCE
) -> DataFrame:
    """Compare each monthly mean with the pooled mean of the preceding calendar months."""
    trailing_window = (
        Window.partitionBy("asset", "parameter")
        .orderBy("month_no")
        .rangeBetween(-months, -1)
    )
    status = drift_status(
        F.col("monthly_mean"), F.col("baseline_mean"), tolerance, symmetric=True
    )
    return (
        compute_monthly_totals(history)
        .filter(F.col("n") > 0)
        .withColumn("month_no", _month_index())
        .select(
            "asset",
            "month",
            "parameter",
            (F.col("total") / F.col("n")).alias("monthly_mean"),
            F.zeroifnull(F.sum("n").over(trailing_window)).alias("n_baseline"),
            pooled_mean(trailing_window).alias("baseline_mean"),
        )
        .withColumn("status", status)
    )


def find_drift_streaks(monthly_status: DataFrame, min_months: int = 2) -> DataFrame:
    """Find runs of consecutive months in which a parameter drifted in the same direction."""
    latest_month = F.max("month").over(Window.partitionBy("asset", "parameter"))
    status_window = Window.partitionBy("asset", "parameter", "status").orderBy("month")
    return (
        monthly_status.withColumn("is_latest", F.col("month") == latest_month)
        .filter(is_drifting(F.col("status")))
        .withColumn("streak", _month_index() - F.row_number().over(status_window))
        .groupBy("asset", "parameter", "status", "streak")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").cast("int").alias("n_months"),
            F.bool_or("is_latest").alias("is_open"),
        )
        .filter(F.col("n_months") >= min_months)
        .select(
            "asset",
            "parameter",
            "first_month",
            "last_month",
            "status",
            "n_months",
            "is_open",
        )
    )


def compare_with_peers(history: DataFrame, registry: DataFrame) -> DataFrame:
    """Compare each asset's mean per load band with the mean of other assets of the same model.

    The peer mean is derived from the model's sum minus the asset's own mean, avoiding a self-join.
    """
    peer_keys = ["model", "parameter", "band_low"]
    asset_means = (
        compute_parameter_totals(get_samples_with_load(history), ["asset", "band_low"])
        .filter(F.col("n") > 0)
        .join(get_engine_models(registry).dropna(), "asset")
        .select("asset", *peer_keys, (F.col("total") / F.col("n")).alias("mean"))
    )
    model_totals = asset_means.groupBy(*peer_keys).agg(
        F.sum("mean").alias("sum_of_means"), (F.count("*") - 1).alias("n_peers")
    )
    peer_mean = F.try_divide(F.col("sum_of_means") - F.col("mean"), "n_peers").alias(
        "peer_mean"
    )
    return asset_means.join(model_totals, peer_keys).select(
        "asset", "parameter", "band_low", "model", "mean", "n_peers", peer_mean
    )


def compare_before_after_service(
    history: DataFrame, service_records: DataFrame, days: int = 30
) -> DataFrame:
    """Average each parameter while running, over the days before and after each dated service."""
    total_exprs = [
        F.expr(f"struct(sum({p}) AS total, count({p}) AS n) AS {p}")
        for p in TREND_PARAMETERS
    ]
    running_samples = prepare_trend_samples(history).filter(is_running())
    daily_totals = running_samples.groupBy("asset", day_of("ts").alias("day")).agg(
        *total_exprs
    )
    service_keys = ["asset", "service_date"]
    comparison_days = (
        service_records.select(*service_keys)
        .dropna()
        .distinct()
        .withColumn("offset", F.explode(F.sequence(F.lit(-days), F.lit(days))))
        .withColumn("day", F.date_add("service_date", "offset"))
        # Force a sort-merge join: Spark's size estimate ignores the explode, risking a broadcast.
        .hint("merge")
    )
    agg_templates = {}
    for period, condition in {"before": "offset < 0", "after": "offset > 0"}.items():
        total, n = (
            f"sum(if({condition}, {{0}}.{field}, 0))" for field in ("total", "n")
        )
        agg_templates |= {
            f"n_{period}": n,
            f"mean_{period}": f"try_divide({total}, {n})",
        }
    service_stats = aggregate_per_column(
        comparison_days.join(daily_totals, ["asset", "day"]),
        service_keys,
        TREND_PARAMETERS,
        "parameter",
        agg_templates,
    )
    return (
        service_records.select("record_id", *service_keys)
        .join(
            service_stats.filter(F.col("n_before") + F.col("n_after") > 0), service_keys
        )
        .select(
            "record_id",
            "parameter",
            "asset",
            "n_before",
            "mean_before",
            "n_after",
            "mean_after",
        )
    )
