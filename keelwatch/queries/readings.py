"""Time-series queries over stored samples: sensor faults, summaries and engine activity."""

from pyspark.sql import DataFrame, SparkSession

from keelwatch.operators import activity, places, sensors
from keelwatch.sinks.destination import Destination
from keelwatch.sources.tables import FleetTables


def rolling_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes relative to an engine's recent readings at the same load.

    A spike is more than four standard deviations from the mean of the previous 20 readings in its
    load band, regardless of their age.
    """
    return sensors.detect_spikes(FleetTables(spark, folder)["engine_history"])


def stuck_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Detect sensors that reported a constant value while the engine was running.

    Requires 12 consecutive equal readings. Nulls, engine stops and data gaps neither extend nor end
    a run. Counters and navigation channels are excluded, since they can legitimately be constant.
    """
    return sensors.detect_stuck_runs(FleetTables(spark, folder)["engine_history"])


def daily_channel_summary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish one row per engine, day and channel, for dashboards and coverage checks.

    On days with samples, a channel with no readings still gets a row, with ``n`` set to 0.
    """
    history = FleetTables(spark, folder)["engine_history"]
    with Destination(spark, output).publishing() as draft:
        return draft.write_table(
            "daily_summary", sensors.compute_daily_summary(history)
        )


def resample_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Resample load, speed and fuel rate to a common 15-minute grid for charting.

    Each grid point uses the reading at that exact time (flagged ``is_measured``) or linear
    interpolation between two readings at most one hour apart. Longer gaps are not filled.
    """
    return sensors.resample(FleetTables(spark, folder)["engine_history"])


def load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running time per engine, month and load band.

    A sample's duration is the time to the next sample, if that is within one hour. ``share`` is
    relative to the engine's monthly total.
    """
    return activity.time_in_load_bands(FleetTables(spark, folder)["engine_history"])


def engine_run_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each engine's samples into continuous runs, with load and fuel metrics.

    An engine stop or a data gap of over one hour ends a session. Day boundaries and samples with a
    null speed do not.
    """
    return activity.build_run_sessions(FleetTables(spark, folder)["engine_history"])


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find each engine's data gaps of over one day and the run hours accrued during them.

    ``gap_end`` is null if the gap is still open as of the fleet's latest sample.
    """
    return activity.find_data_gaps(FleetTables(spark, folder)["engine_history"])


def daily_distance_and_fuel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily distance sailed and fuel consumption per kilometre for each engine.

    A leg connects two valid position fixes at most one hour apart and is assigned to its start
    date. Fuel covers only legs where the counter is non-null and non-decreasing; the rate requires
    at least one kilometre of such legs.
    """
    return activity.daily_voyages(FleetTables(spark, folder)["engine_history"])


def berth_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the harbours and anchorages used by the fleet.

    Returns one row per 1/128-degree grid cell with at least three samples below 1 km/h. Adjacent
    cells form an area, identified by its southernmost, then westernmost, cell.
    """
    return places.find_berths(FleetTables(spark, folder)["engine_history"])
