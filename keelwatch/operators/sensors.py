"""Per-channel analysis: spikes, stuck sensors, cylinder and phase imbalance, and resampling."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch import channels
from keelwatch.functions.clock import (
    HOUR,
    day_of,
    epoch_seconds,
    from_epoch_seconds,
    month_of,
)
from keelwatch.functions.engine import is_running, sorted_array_median, phase_imbalance
from keelwatch.operators.distributions import OUTLIER_TOLERANCE
from keelwatch.operators.lookback import lag_sql, with_lookback
from keelwatch.operators.relational import (
    aggregate_per_column,
    distinct_values_subquery,
    unpivot_readings,
    with_columns_no_pushdown,
)
from keelwatch.operators.samples import get_extra_channel_profiles
from keelwatch.operators.timeline import Sessionizer, drop_null_timestamps, with_next
from keelwatch.operators.trends import get_running_samples


def detect_spikes(
    history: DataFrame, window_size: int = 20, z_threshold: float = 4.0
) -> DataFrame:
    """Detect outliers relative to the previous ``window_size`` readings in the same load band."""
    readings = with_lookback(
        get_running_samples(history),
        ["asset", "band_low"],
        channels.TREND_PARAMETERS,
        window_size,
    )
    lag_exprs = [lag_sql(offset) for offset in range(window_size, 0, -1)]
    total = F.expr(" + ".join(lag_exprs))
    sum_squares = F.expr(
        " + ".join(f"pow({value} - recent_mean, 2)" for value in lag_exprs)
    )
    readings = readings.filter(f"{lag_exprs[0]} IS NOT NULL")
    readings = with_columns_no_pushdown(readings, {"recent_mean": total / window_size})
    readings = with_columns_no_pushdown(
        readings, {"recent_stddev": F.sqrt(sum_squares / (window_size - 1))}
    )
    mean = F.col("recent_mean")
    stddev = F.col("recent_stddev")
    is_spike = F.abs(F.col("reading") - mean) > z_threshold * stddev + OUTLIER_TOLERANCE
    return readings.filter(is_spike).select(
        "asset", "ts", F.col("channel").alias("parameter"), "reading", mean, stddev
    )


def detect_stuck_runs(history: DataFrame, min_readings: int = 12) -> DataFrame:
    """Detect runs of at least ``min_readings`` identical sensor readings on running engines.

    Only readings from position ``min_readings`` of a run onward are sessionized, so a healthy
    sensor contributes no rows to that step.
    """
    excluded_channels = (*channels.COUNTERS, *channels.NAVIGATION_CHANNELS)
    sensors = [
        channel
        for channel in channels.STANDARD_CHANNELS
        if channel not in excluded_channels
    ]
    reading = F.col("reading")
    is_stuck = " AND ".join(
        f"{lag_sql(offset)} = reading" for offset in range(min_readings)
    )
    is_first = ~F.expr(lag_sql(min_readings)).eqNullSafe(reading)
    stuck = (
        with_lookback(
            drop_null_timestamps(history).filter(is_running()),
            ["asset"],
            sensors,
            min_readings,
        )
        .filter(is_stuck)
        .withColumns(
            {
                "is_first": is_first,
                "first_ts": F.expr(lag_sql(min_readings - 1, "times")),
                "n": F.when(is_first, min_readings).otherwise(1),
            }
        )
    )
    measures = {"is_first": F.max, "first_ts": F.min, "n": F.sum}
    runs = Sessionizer(
        ["asset", "channel"], measures, state=["reading"], opener="is_first"
    ).find(stuck)
    return runs.select(
        "asset", "channel", "first_ts", F.col("end_ts").alias("last_ts"), reading, "n"
    )


def _make_extra_channel_getter(aliases: DataFrame) -> Callable[[str], Column]:
    """Return a function that reads an extra channel by name, or null if no profile lists it."""
    known_channels = distinct_values_subquery(
        get_extra_channel_profiles(aliases).select("channel")
    )
    return lambda channel: F.when(
        F.array_contains(known_channels, channel), F.col("extras")[channel]
    )


def compute_port_deviations(samples: DataFrame, aliases: DataFrame) -> DataFrame:
    """Compute each exhaust port's deviation from the median of all ports, per asset and month.

    Each sample holds all its ports, so they are compared per row and only aggregates are shuffled.
    """
    port_readings = F.array(
        *map(_make_extra_channel_getter(aliases), channels.EXHAUST_PORTS.values())
    )
    sorted_readings = F.col("ordered")
    reading = F.col("reading")
    return (
        samples.filter(F.size("extras") >= 2)
        .select("asset", month_of("ts").alias("month"), port_readings.alias("by_port"))
        .withColumn("ordered", F.sort_array(F.array_compact("by_port")))
        .select("*", F.posexplode("by_port").alias("index", "reading"))
        .filter(reading.isNotNull() & (F.size(sorted_readings) >= 2))
        .groupBy("asset", "month", (F.col("index") + 1).alias("port"))
        .agg(
            F.count("*").alias("n"),
            F.avg(reading - sorted_array_median(sorted_readings)).alias(
                "mean_deviation"
            ),
            F.count_if(reading == F.element_at(sorted_readings, -1)).alias("n_hottest"),
            F.count_if(reading == sorted_readings[0]).alias("n_coldest"),
        )
    )


def compute_daily_phase_imbalance(samples: DataFrame, aliases: DataFrame) -> DataFrame:
    """Compute the mean and maximum current and voltage imbalance per generator and day."""
    get_extra_channel = _make_extra_channel_getter(aliases)
    imbalances = samples.withColumns(
        {
            quantity: phase_imbalance([get_extra_channel(phase) for phase in phases])
            for quantity, phases in channels.GENERATOR_PHASES.items()
        }
    )
    return (
        unpivot_readings(
            imbalances, ["asset", "ts"], list(channels.GENERATOR_PHASES), "quantity"
        )
        .groupBy("asset", day_of("ts").alias("sample_date"), "quantity")
        .agg(
            F.count("*").alias("n"),
            F.avg("reading").alias("mean_pct"),
            F.max("reading").alias("max_pct"),
        )
    )


def compute_daily_summary(history: DataFrame) -> DataFrame:
    """Compute coverage, range, mean and latest reading per asset, day and standard channel."""
    measures = {
        "n": "count({0})",
        "n_missing": "count(*) - count({0})",
        "lowest": "min({0})",
        "highest": "max({0})",
        "mean": "try_divide(sum({0}), count({0}))",
        "latest": "max_by({0}, if({0} IS NULL, NULL, ts))",
    }
    dated_samples = drop_null_timestamps(history).withColumn(
        "sample_date", day_of("ts")
    )
    return aggregate_per_column(
        dated_samples,
        ["asset", "sample_date"],
        channels.STANDARD_CHANNELS,
        "channel",
        measures,
    )


def latest_readings(history: DataFrame) -> DataFrame:
    """Return the latest non-null reading per asset and standard channel. Supports streaming."""
    return (
        unpivot_readings(
            drop_null_timestamps(history),
            ["asset", "ts"],
            channels.STANDARD_CHANNELS,
            "channel",
        )
        .groupBy("asset", "channel")
        .agg(F.max("ts").alias("ts"), F.max_by("reading", "ts").alias("reading"))
    )


def resample(
    history: DataFrame,
    columns: Sequence[str] = ("load_pct", "rpm", "fuel_rate"),
    step: int = 900,
    max_gap: int = HOUR,
) -> DataFrame:
    """Resample to a ``step``-second grid, interpolating linearly across gaps up to ``max_gap``.

    Each reading generates the grid points from its timestamp (inclusive) to the next (exclusive).
    """
    readings = unpivot_readings(
        drop_null_timestamps(history), ["asset", "ts"], columns, "channel"
    )
    ts_seconds = F.col("second")
    reading = F.col("reading")
    first_tick = F.ceil(ts_seconds / step)
    last_tick = F.floor((ts_seconds + F.coalesce("step_seconds", F.lit(1)) - 1) / step)
    elapsed = F.col("tick") * step - ts_seconds
    interpolated = reading + (F.col("next_reading") - reading) * elapsed / F.col(
        "step_seconds"
    )
    return (
        with_next(readings, ["asset", "channel"], ["reading"], max_gap)
        .withColumn("second", epoch_seconds(F.col("ts")))
        .withColumn(
            "tick",
            F.explode(
                F.when(first_tick <= last_tick, F.sequence(first_tick, last_tick))
            ),
        )
        .select(
            "asset",
            "channel",
            from_epoch_seconds(F.col("tick") * step).alias("grid_ts"),
            F.when(elapsed == 0, reading).otherwise(interpolated).alias("reading"),
            (elapsed == 0).alias("is_measured"),
        )
    )
