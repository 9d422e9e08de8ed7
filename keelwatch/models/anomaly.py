"""Per-engine multivariate anomaly scoring for telemetry samples."""

from collections.abc import Sequence
from itertools import combinations
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch import scratch
from keelwatch.functions.engine import is_running
from keelwatch.functions.schedule import positive_or_null
from keelwatch.operators.relational import select_non_null, join_lookup, named

SCORED_CHANNELS = ("load_pct", "coolant_temp", "oil_press", "fuel_rate", "exh_l")

# Channels are treated as collinear if the correlation matrix determinant is below this threshold.
_MIN_DETERMINANT = 1e-9


def _cholesky_entry(row: int, column: int) -> Column:
    return F.col(f"factor_{row}_{column}")


def _fit_asset_distributions(
    samples: DataFrame, channels: Sequence[str], min_samples: int
) -> DataFrame:
    """Compute per-asset means, standard deviations and the correlation matrix's Cholesky factor."""
    moments = {"n": F.count("*")}
    for i, channel in enumerate(channels):
        moments[f"mean_{i}"] = F.avg(channel)
        moments[f"scale_{i}"] = F.when(
            F.min(channel) < F.max(channel), F.stddev_samp(channel)
        )
    for column, row in combinations(range(len(channels)), 2):
        moments[f"factor_{row}_{column}"] = F.try_divide(
            F.covar_samp(channels[row], channels[column]),
            moments[f"scale_{row}"] * moments[f"scale_{column}"],
        )
    asset_stats = (
        samples.groupBy("asset").agg(*named(moments)).filter(F.col("n") >= min_samples)
    )

    # Overwrite the correlations with the Cholesky factor, one matrix column at a time.
    for column in range(len(channels)):
        partial_sums = {
            row: sum(
                (
                    _cholesky_entry(row, k) * _cholesky_entry(column, k)
                    for k in range(column)
                ),
                F.lit(0.0),
            )
            for row in range(column, len(channels))
        }
        pivot = F.sqrt(positive_or_null(1 - partial_sums.pop(column)))
        below_diagonal = {
            f"factor_{row}_{column}": (_cholesky_entry(row, column) - partial_sums[row])
            / pivot
            for row in partial_sums
        }
        asset_stats = asset_stats.withColumns(
            {f"factor_{column}_{column}": pivot, **below_diagonal}
        )
    sqrt_determinant = prod(_cholesky_entry(i, i) for i in range(len(channels)))
    return asset_stats.withColumn(
        "is_regular", F.pow(sqrt_determinant, 2) >= _MIN_DETERMINANT
    )


def compute_anomaly_scores(
    history: DataFrame, channels: Sequence[str] = SCORED_CHANNELS, min_samples: int = 30
) -> DataFrame:
    """Compute each running sample's squared Mahalanobis distance from its asset's mean.

    The score is null for assets with a constant channel or collinear channels.
    """
    samples = select_non_null(history.filter(is_running()), "asset", "ts", *channels)
    asset_stats = scratch.stage(
        _fit_asset_distributions(samples, channels, min_samples), "channel-shapes"
    )
    scored = join_lookup(samples, asset_stats, ["asset"], salt_by="ts")
    whitened: list[Column] = []
    for row, channel in enumerate(channels):
        z_score = F.try_divide(F.col(channel) - F.col(f"mean_{row}"), f"scale_{row}")
        predicted = sum(
            (
                _cholesky_entry(row, k) * component
                for k, component in enumerate(whitened)
            ),
            F.lit(0.0),
        )
        scored = scored.withColumn(
            f"white_{row}", (z_score - predicted) / _cholesky_entry(row, row)
        )
        whitened.append(F.col(f"white_{row}"))
    score = F.when(F.col("is_regular"), sum(value * value for value in whitened))
    return scored.select("asset", "ts", score.alias("score"))
