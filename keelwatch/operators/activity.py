"""Engine activity over time: run sessions, load profiles, data gaps and distance sailed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.functions.clock import DAY, HOUR, day_of, month_of, seconds_between
from keelwatch.functions.engine import (
    band_lower_bound,
    great_circle_km,
    has_position,
    is_running,
)
from keelwatch.operators.timeline import (
    Sessionizer,
    max_timestamp_subquery,
    drop_null_timestamps,
    with_next,
)

# A run session ends when the engine stops or reports no samples for over an hour.
RUN_SESSIONS = Sessionizer(
    keys=["asset"],
    measures={
        "n_samples": F.sum,
        "n_loads": F.sum,
        "total_load": F.sum,
        "max_load": F.max,
        "min_fuel": F.min,
        "max_fuel": F.max,
    },
    state=["is_running"],
    max_gap=HOUR,
    keep="is_running",
)


def select_session_samples(history: DataFrame) -> DataFrame:
    """Select the samples and channels needed to build run sessions."""
    valid_samples = drop_null_timestamps(history).filter(F.col("rpm").isNotNull())
    return valid_samples.select("asset", "ts", "rpm", "load_pct", "total_fuel")


def build_partial_sessions(samples: DataFrame) -> DataFrame:
    """Build partial run sessions within each asset and day."""
    load = F.col("load_pct")
    fuel = F.col("total_fuel")
    with_measures = samples.withColumns(
        {
            "is_running": is_running(),
            "n_samples": F.lit(1),
            "n_loads": load.isNotNull().cast("int"),
            "total_load": load,
            "max_load": load,
            "min_fuel": fuel,
            "max_fuel": fuel,
        }
    )
    return RUN_SESSIONS.pieces(with_measures)


def merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial sessions into complete run sessions with load and fuel metrics."""
    return RUN_SESSIONS.stitch(partial_sessions).select(
        "asset",
        "start_ts",
        "end_ts",
        "n_samples",
        F.try_divide("total_load", "n_loads").alias("mean_load"),
        "max_load",
        (F.col("max_fuel") - F.col("min_fuel")).alias("fuel_used"),
    )


def build_run_sessions(history: DataFrame) -> DataFrame:
    """Sessionize each asset's history into periods of continuous running."""
    return merge_partial_sessions(
        build_partial_sessions(select_session_samples(history))
    )


def time_in_load_bands(history: DataFrame, max_gap: int = HOUR) -> DataFrame:
    """Compute the seconds and share of running time in each load band per asset and month."""
    samples = drop_null_timestamps(history).select("asset", "ts", "rpm", "load_pct")
    month_total = F.sum("seconds").over(Window.partitionBy("asset", "month"))
    return (
        with_next(samples, ["asset"], [], max_gap)
        .filter(is_running() & F.col("step_seconds").isNotNull())
        .groupBy(
            "asset",
            month_of("ts").alias("month"),
            band_lower_bound(F.col("load_pct")).alias("band_low"),
        )
        .agg(F.sum("step_seconds").alias("seconds"))
        .withColumn("share", F.try_divide("seconds", month_total))
    )


def find_data_gaps(history: DataFrame) -> DataFrame:
    """Find gaps longer than a day in each asset's samples.

    This includes the trailing gap from an asset's last sample to the fleet's latest timestamp.
    Such gaps can't fit within one day, so only each day's first and last samples are compared.
    """
    daily_bounds = (
        drop_null_timestamps(history)
        .groupBy("asset", day_of("ts").alias("day"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.min_by("smh", "ts").alias("first_smh"),
            F.max("ts").alias("gap_start"),
            F.max_by("smh", "ts").alias("last_smh"),
        )
    )
    day_window = Window.partitionBy("asset").orderBy("day")
    effective_end = F.coalesce("gap_end", max_timestamp_subquery(history))
    return (
        daily_bounds.withColumn("gap_end", F.lead("first_ts").over(day_window))
        .withColumn(
            "hours_unseen", F.lead("first_smh").over(day_window) - F.col("last_smh")
        )
        .withColumn("gap_seconds", seconds_between(F.col("gap_start"), effective_end))
        .filter(F.col("gap_seconds") > DAY)
        .select("asset", "gap_start", "gap_end", "gap_seconds", "hours_unseen")
    )


def daily_voyages(history: DataFrame, max_gap: int = HOUR) -> DataFrame:
    """Compute the distance sailed and fuel used between position fixes per asset and day."""
    columns = ["latitude", "longitude", "total_fuel"]
    positions = (
        drop_null_timestamps(history)
        .filter(has_position())
        .select("asset", "ts", *columns)
    )
    coordinates = map(
        F.col, ("latitude", "longitude", "next_latitude", "next_longitude")
    )
    fuel_used = F.col("next_total_fuel") - F.col("total_fuel")
    litres = F.sum(F.when(fuel_used >= 0, fuel_used))
    metered_km = F.sum(F.when(fuel_used >= 0, F.col("km")))
    return (
        with_next(positions, ["asset"], columns, max_gap)
        .dropna(subset="step_seconds")
        .withColumn("km", great_circle_km(*coordinates))
        .groupBy("asset", F.col("day").alias("sample_date"))
        .agg(
            F.count("*").alias("n_legs"),
            F.sum("km").alias("km"),
            litres.alias("fuel_litres"),
            F.when(metered_km >= 1, litres / metered_km).alias("litres_per_km"),
        )
    )
