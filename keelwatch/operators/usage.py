"""Engine usage metrics derived from run-hour and fuel counters.

Most operators start from one row per asset and day, pre-aggregated map-side before any shuffle.
This removes skew: the busiest engine then has no more rows than any other.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.channels import COUNTERS
from keelwatch.functions.clock import DAY, HOUR, day_of, month_of, seconds_between
from keelwatch.functions.engine import sorted_array_median
from keelwatch.operators.registry import with_model
from keelwatch.operators.relational import select_non_null, unpivot_readings
from keelwatch.operators.timeline import drop_null_timestamps, with_next, with_previous


def compute_counter_ranges(history: DataFrame) -> DataFrame:
    """Compute the sample count, latest timestamp and each counter's min/max by asset and day."""
    counters = {"smh": "smh", "fuel": "total_fuel"}
    range_cols = {
        f"{bound}_{name}": F.col(counters[name])
        for name in counters
        for bound in ("first", "last")
    }
    base_cols = {
        "usage_date": day_of("ts"),
        "n_samples": F.lit(1),
        "last_ts": F.col("ts"),
    }
    return joined_ranges(
        drop_null_timestamps(history).withColumns(base_cols | range_cols)
    )


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Merge partial ``compute_counter_ranges`` results into one row per asset and day."""
    return ranges.groupBy("asset", "usage_date").agg(
        F.sum("n_samples").alias("n_samples"),
        *(F.min(name).alias(name) for name in ("first_smh", "first_fuel")),
        *(F.max(name).alias(name) for name in ("last_smh", "last_fuel", "last_ts")),
    )


def compute_usage_from_ranges(ranges: DataFrame) -> DataFrame:
    """Convert counter ranges to each counter's usage and maximum by asset and day."""
    usage_exprs = (
        "last_smh - first_smh AS smh_used",
        "last_fuel - first_fuel AS fuel_used",
    )
    max_cols = "last_smh", "last_fuel", "last_ts"
    return ranges.selectExpr(
        "asset", "usage_date", "n_samples", *usage_exprs, *max_cols
    )


def compute_daily_usage(history: DataFrame) -> DataFrame:
    """Compute each counter's usage and maximum by asset and day from the samples."""
    return compute_usage_from_ranges(compute_counter_ranges(history))


def compute_usage_profile(daily_usage: DataFrame) -> DataFrame:
    """Compute each asset's median daily usage, maximum counter values and latest timestamp."""
    return daily_usage.groupBy("asset").agg(
        F.median("smh_used").alias("smh_by_day"),
        F.median("fuel_used").alias("fuel_by_day"),
        *(
            F.max(column).alias(column)
            for column in ("last_smh", "last_fuel", "last_ts")
        ),
    )


def compute_usage_rollup(daily_usage: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate usage by model and month, by model, by month and for the whole fleet."""
    has_both_counters = F.col("smh_used").isNotNull() & F.col("fuel_used").isNotNull()
    monthly_usage = daily_usage.groupBy(
        "asset", month_of("usage_date").alias("month")
    ).agg(
        F.count("*").alias("n_days"),
        F.sum("smh_used").alias("run_hours"),
        F.sum("fuel_used").alias("fuel_litres"),
        F.sum(F.when(has_both_counters, F.col("smh_used"))).alias("paired_hours"),
        F.sum(F.when(has_both_counters, F.col("fuel_used"))).alias("paired_litres"),
    )
    levels = F.lit(["model_month", "model", "month", "fleet"])
    sum_cols = ["n_days", "run_hours", "fuel_litres"]
    return (
        with_model(monthly_usage, registry)
        .cube("model", "month")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            F.count_distinct("asset").alias("n_assets"),
            *(F.sum(column).alias(column) for column in sum_cols),
            F.try_divide(F.sum("paired_litres"), F.sum("paired_hours")).alias(
                "litres_per_hour"
            ),
        )
        .select("level", "model", "month", "n_assets", *sum_cols, "litres_per_hour")
    )


def backtest_daily_hours(history: DataFrame) -> DataFrame:
    """Compare daily run hours predicted from prior months with actuals, by asset and month."""
    daily_usage = (
        select_non_null(history, "asset", "ts", "smh")
        .groupBy("asset", day_of("ts").alias("day"))
        .agg(
            (F.max("smh") - F.min("smh")).alias("used"),
            F.max_by("smh", "ts").alias("smh"),
            F.max("ts").alias("ts"),
        )
    )
    monthly_usage = daily_usage.groupBy("asset", month_of("day").alias("month")).agg(
        F.collect_list("used").alias("used_by_day"),
        F.max_by("smh", "ts").alias("smh"),
        F.max("ts").alias("ts"),
    )
    asset_window = Window.partitionBy("asset").orderBy("month")
    prior_usage = F.collect_list("used_by_day").over(
        asset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    elapsed_days = seconds_between(F.lag("ts").over(asset_window), F.col("ts")) / DAY
    return monthly_usage.select(
        "asset",
        "month",
        sorted_array_median(F.sort_array(F.flatten(prior_usage))).alias(
            "predicted_by_day"
        ),
        elapsed_days.alias("elapsed_days"),
        ((F.col("smh") - F.lag("smh").over(asset_window)) / elapsed_days).alias(
            "actual_by_day"
        ),
    ).dropna(subset="elapsed_days")


def detect_counter_anomalies(
    history: DataFrame, tolerance_hours: float = 1.0
) -> DataFrame:
    """Find counter decreases, and run-hour increases above the elapsed time plus a tolerance."""
    readings = unpivot_readings(
        drop_null_timestamps(history), ["asset", "ts"], COUNTERS, "counter"
    )
    delta = F.col("reading") - F.col("prev_reading")
    elapsed_hours = seconds_between(F.col("prev_ts"), F.col("ts")) / HOUR
    is_jump = (F.col("counter") == "smh") & (delta > elapsed_hours + tolerance_hours)
    return (
        with_previous(readings, ["asset", "counter"], "ts", day_of("ts"))
        .withColumn("anomaly", F.when(delta < 0, "decrease").when(is_jump, "jump"))
        .dropna(subset="anomaly")
        .select(
            "asset", "counter", "ts", "anomaly", "reading", "prev_ts", "prev_reading"
        )
    )


def derive_fuel_rate_from_counter(history: DataFrame, max_gap: int = HOUR) -> DataFrame:
    """Derive litres per hour, as ``value``, from the fuel counter's increase to the next sample."""
    fuel_samples = select_non_null(history, "asset", "ts", "total_fuel")
    steps = with_next(fuel_samples, ["asset"], ["total_fuel"], max_gap)
    delta = F.col("next_total_fuel") - F.col("total_fuel")
    rate = F.try_divide(delta * HOUR, "step_seconds")
    return steps.filter(delta >= 0).select("asset", "ts", rate.alias("value"))


def reconcile_fuel(history: DataFrame, max_gap: int = HOUR) -> DataFrame:
    """Compare litres from the integrated fuel rate with the fuel counter, by asset and month."""
    fuel_samples = select_non_null(history, "asset", "ts", "fuel_rate", "total_fuel")
    hours = F.col("step_seconds") / HOUR
    mean_rate = (F.col("fuel_rate") + F.col("next_fuel_rate")) / 2
    return (
        with_next(fuel_samples, ["asset"], ["fuel_rate", "total_fuel"], max_gap)
        .dropna(subset="step_seconds")
        .groupBy("asset", month_of("ts").alias("month"))
        .agg(
            F.count("*").alias("n_steps"),
            (F.sum("step_seconds") / HOUR).alias("hours"),
            F.sum(hours * mean_rate).alias("litres_by_rate"),
            F.sum(F.col("next_total_fuel") - F.col("total_fuel")).alias(
                "litres_by_counter"
            ),
        )
        .withColumn("ratio", F.try_divide("litres_by_counter", "litres_by_rate"))
    )
