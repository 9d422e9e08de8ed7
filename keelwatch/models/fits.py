"""Per-engine least-squares fits, solved from moments that support map-side aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch import scratch
from keelwatch.channels import TREND_PARAMETERS
from keelwatch.functions.clock import DAY, seconds_between
from keelwatch.operators.relational import join_lookup, unpivot_readings
from keelwatch.operators.trends import get_running_samples

# Above this correlation, time and load are too collinear to estimate their effects separately.
_MAX_CORRELATION = 0.999


def fit_fuel_curves(history: DataFrame) -> DataFrame:
    """Regress fuel rate on load for each running engine; return the coefficients and fit metrics.

    Residuals are aggregated in a second pass. Deriving them from the moments would cause
    catastrophic cancellation when the fit is close.
    """
    load, fuel = F.col("load_pct"), F.col("fuel_rate")
    samples = get_running_samples(history).filter(fuel.isNotNull())
    slope = F.try_divide(F.covar_pop(load, fuel), F.var_pop(load))
    coefficients = scratch.stage(
        samples.groupBy("asset")
        .agg(
            (F.avg(fuel) - slope * F.avg(load)).alias("intercept"),
            F.when(F.min(load) < F.max(load), slope).alias("slope"),
            F.when(F.min(fuel) < F.max(fuel), F.var_pop(fuel)).alias("variance"),
        )
        .dropna(subset="slope"),
        "fuel-lines",
    )
    mse = F.avg(F.pow(fuel - F.col("intercept") - F.col("slope") * load, 2))
    return (
        join_lookup(samples, coefficients, ["asset"], salt_by="ts")
        .groupBy("asset")
        .agg(
            F.count("*").alias("n"),
            F.any_value("intercept").alias("intercept"),
            F.any_value("slope").alias("slope"),
            F.sqrt(mse).alias("rmse"),
            (1 - F.try_divide(mse, F.any_value("variance"))).alias("r2"),
        )
    )


def fit_wear_rates(
    history: DataFrame,
    origin: str = "2024-01-01",
    min_readings: int = 30,
    min_days: int = 7,
) -> DataFrame:
    """Regress each running engine's trend parameters on days since ``origin`` and load."""
    elapsed = seconds_between(F.lit(origin).cast("timestamp_ntz"), F.col("ts"))
    samples = get_running_samples(history).withColumn("elapsed", elapsed)
    readings = unpivot_readings(
        samples, ["asset", "elapsed", "load_pct"], TREND_PARAMETERS, "parameter"
    )
    days = F.col("elapsed") / DAY
    load = F.col("load_pct")
    reading = F.col("reading")

    var_days = F.var_pop(days)
    var_load = F.var_pop(load)
    cov_days_load = F.covar_pop(days, load)
    cov_days_reading = F.covar_pop(days, reading)
    cov_load_reading = F.covar_pop(load, reading)
    is_identifiable = (F.min(load) < F.max(load)) & (
        F.abs(cov_days_load) <= _MAX_CORRELATION * F.sqrt(var_days * var_load)
    )
    determinant = F.when(
        is_identifiable, var_days * var_load - cov_days_load * cov_days_load
    )
    per_day = F.try_divide(
        cov_days_reading * var_load - cov_load_reading * cov_days_load, determinant
    )
    per_load = F.try_divide(
        cov_load_reading * var_days - cov_days_reading * cov_days_load, determinant
    )
    return (
        readings.groupBy("asset", "parameter")
        .agg(
            F.count("*").alias("n"),
            (F.avg(reading) - per_day * F.avg(days) - per_load * F.avg(load)).alias(
                "intercept"
            ),
            per_day.alias("per_day"),
            per_load.alias("per_load"),
            (F.max("elapsed") - F.min("elapsed")).alias("span"),
        )
        .filter((F.col("n") >= min_readings) & (F.col("span") >= min_days * DAY))
        .drop("span")
    )
