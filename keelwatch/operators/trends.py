"""Baselines and monthly drift detection for each engine's health parameters."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from keelwatch.channels import TREND_PARAMETERS
from keelwatch.functions import engine
from keelwatch.functions.clock import month_of
from keelwatch.operators.derived import with_exhaust_diff
from keelwatch.operators.distributions import clip_outliers, describe
from keelwatch.operators.registry import get_engine_models
from keelwatch.operators.relational import aggregate_per_column, join_lookup
from keelwatch.operators.timeline import drop_null_timestamps
from keelwatch.schemas import BASELINE, MONTHLY, STATUS

BY_ASSET = ("asset",)
BY_MONTH = ("asset", "month")


@dataclass(frozen=True)
class TrendOptions:
    """Tracked parameters and drift settings for trend reports; see ``engine.drift_status``."""

    parameters: Sequence[str] = TREND_PARAMETERS
    band_width: int = engine.BAND_WIDTH
    tolerance: float = engine.DRIFT_TOLERANCE
    symmetric: bool = False


def prepare_trend_samples(
    history: DataFrame, band_width: int = engine.BAND_WIDTH
) -> DataFrame:
    """Drop null timestamps and add ``exh_diff``, ``month`` and the load band's ``band_low``."""
    return with_exhaust_diff(drop_null_timestamps(history)).withColumns(
        {
            "month": month_of("ts"),
            "band_low": engine.band_lower_bound(F.col("load_pct"), band_width),
        }
    )


def get_samples_with_load(history: DataFrame) -> DataFrame:
    """Return trend samples with a non-null load."""
    return prepare_trend_samples(history).filter(F.col("load_pct").isNotNull())


def get_running_samples(history: DataFrame) -> DataFrame:
    """Return trend samples where the engine is running and the load is non-null."""
    return get_samples_with_load(history).filter(engine.is_running())


def compute_parameter_totals(
    samples: DataFrame,
    keys: Sequence[str],
    parameters: Sequence[str] = TREND_PARAMETERS,
) -> DataFrame:
    """Compute the ``total`` and count ``n`` of each parameter per group. Supports streaming."""
    measures = {"total": "sum({0})", "n": "count({0})"}
    return aggregate_per_column(samples, keys, parameters, "parameter", measures)


def pooled_mean(window: WindowSpec) -> Column:
    """Compute the pooled mean from the parameter totals and counts in ``window``."""
    return F.try_divide(F.sum("total").over(window), F.sum("n").over(window))


def compute_band_statistics(
    history: DataFrame,
    grains: Sequence[Sequence[str]],
    options: TrendOptions = TrendOptions(),
) -> DataFrame:
    """Compute parameter statistics by load band for each set of grouping keys in ``grains``."""
    samples = prepare_trend_samples(history, options.band_width)
    stats_df = describe(
        samples, [[*keys, "band_low"] for keys in grains], options.parameters
    )
    label = engine.band_label(F.col("band_low"), options.band_width)
    return stats_df.withColumn("load_band", label)


def compute_baseline_statistics(
    history: DataFrame, options: TrendOptions = TrendOptions()
) -> DataFrame:
    """Compute each parameter's mean, median, stddev and count by asset and load band."""
    return compute_band_statistics(history, [BY_ASSET], options).select(*BASELINE.names)


def compute_monthly_statistics(
    history: DataFrame, options: TrendOptions = TrendOptions()
) -> DataFrame:
    """Compute each parameter's mean, median, stddev and count by asset, month and load band."""
    return compute_band_statistics(history, [BY_MONTH], options).select(*MONTHLY.names)


def compute_monthly_totals(
    history: DataFrame, options: TrendOptions = TrendOptions()
) -> DataFrame:
    """Compute parameter totals by asset and month."""
    return compute_parameter_totals(
        prepare_trend_samples(history), BY_MONTH, options.parameters
    )


def added_up_by_month(parts: DataFrame) -> DataFrame:
    """Roll up partial totals, such as those per load band or batch, into monthly totals."""
    sums = F.sum("total").alias("total"), F.sum("n").alias("n")
    return parts.groupBy(*BY_MONTH, "parameter").agg(*sums)


def compute_monthly_status(
    totals: DataFrame, options: TrendOptions = TrendOptions()
) -> DataFrame:
    """Classify each monthly mean's drift from the asset's overall mean, including that month."""
    status = engine.drift_status(
        F.col("monthly_mean"),
        F.col("baseline_mean"),
        options.tolerance,
        options.symmetric,
    )
    return (
        totals.withColumn("monthly_mean", F.try_divide("total", "n"))
        .withColumn(
            "baseline_mean", pooled_mean(Window.partitionBy("asset", "parameter"))
        )
        .withColumn("status", status)
        .select(*STATUS.names)
    )


def compute_clipped_statistics(
    history: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute baselines by asset, parameter and load band, sigma-clipped to exclude outliers."""
    clipped = clip_outliers(
        get_samples_with_load(history),
        ["asset", "band_low"],
        TREND_PARAMETERS,
        num_stddevs,
    )
    return clipped.select(
        "asset",
        "parameter",
        "band_low",
        "n_kept",
        "n_removed",
        "mean",
        "stddev",
        "rounds",
    )


def _compute_approx_percentiles(
    samples: DataFrame, key: str, percentiles: list[int], accuracy: int
) -> DataFrame:
    """Estimate percentiles with a rank error of 1/accuracy, using sketches merged map-side."""
    fractions = ", ".join(str(percentile / 100) for percentile in percentiles)
    percentile_expr = f"percentile_approx({{0}}, array({fractions}), {accuracy})"
    measures = {"n": "count({0})", "values": percentile_expr}
    stats_df = aggregate_per_column(
        samples, [key, "band_low"], TREND_PARAMETERS, "parameter", measures
    )
    percentile_cols = [
        F.col("values")[i].alias(f"p{p:02d}") for i, p in enumerate(percentiles)
    ]
    return stats_df.filter(F.col("n") > 0).select(
        key, "parameter", "band_low", "n", *percentile_cols
    )


def compute_baseline_ranges(history: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles by asset, parameter and band in one pass."""
    return _compute_approx_percentiles(
        prepare_trend_samples(history), "asset", [5, 50, 95], accuracy
    )


def compute_model_limits(
    history: DataFrame, registry: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the 1st and 99th percentiles for running engines by model, parameter and band."""
    models = get_engine_models(registry).dropna()
    samples = join_lookup(get_running_samples(history), models, ["asset"], salt_by="ts")
    return _compute_approx_percentiles(samples, "model", [1, 99], accuracy)
