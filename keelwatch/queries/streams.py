"""Queries that run the streaming jobs over all currently available input.

When rerun with the same ``output``, each job resumes from its checkpoint and reads only new files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelwatch.operators.derived import DerivedChannel, port_temperatures
from keelwatch.operators.maintenance import ForecastOptions
from keelwatch.queries.inputs import RUN_DATE
from keelwatch.schemas import ALERTS, HISTORY, TELEMETRY
from keelwatch.sinks.destination import Destination
from keelwatch.sources.frames import create_empty_df
from keelwatch.sources.tables import FleetTables
from keelwatch.streaming import alerts, monitoring, telemetry


def _run_stream_to_completion(
    job: Callable[..., StreamingQuery],
    spark: SparkSession,
    folder: str,
    output: str | None,
    **options: object,
) -> Destination:
    tables = FleetTables(spark, folder)
    destination = Destination(spark, output)
    job(tables, destination, **options).awaitTermination()
    return destination


def stream_telemetry_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert streamed log lines into the history. Late and corrected samples replace stored ones.

    The table is seeded from the stored history and has no retention limit. Conflicts are resolved
    by export order, not batch order. ``export_id`` is null on rows from the stored history.
    """
    release = _run_stream_to_completion(
        telemetry.upsert_log_rows, spark, folder, output
    ).current()
    return (
        telemetry.LIVE_HISTORY.read(release)
        .select(*HISTORY.names, "export_id")
        .drop("extras")
    )


def stream_derived_channels(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply two derived channel rules while streaming log lines into an empty history.

    For cylinder-profile engines, a missing left exhaust temperature is filled with the mean exhaust
    port temperature. Electrical-profile engines get ``fuel_per_load`` when the load is positive.
    """
    tables = FleetTables(
        spark, folder, engine_history=create_empty_df(spark, TELEMETRY)
    )
    profiles = tables["asset_rules"].filter("kind = 'profile'")

    def get_assets_with_profile(profile: str) -> DataFrame:
        return profiles.filter(F.col("target_name") == profile).select("asset")

    port_temps = port_temperatures()
    port_mean = F.try_divide(
        F.aggregate(port_temps, F.lit(0.0), lambda acc, x: acc + x), F.size(port_temps)
    )
    fuel_per_load = F.expr("if(load_pct > 0, fuel_rate / load_pct, NULL)")
    rules = [
        DerivedChannel("exh_l", port_mean, get_assets_with_profile("cylinder")),
        DerivedChannel(
            "fuel_per_load", fuel_per_load, get_assets_with_profile("electrical")
        ),
    ]
    destination = Destination(spark, output)
    telemetry.upsert_log_rows(tables, destination, derived=rules).awaitTermination()
    history = telemetry.LIVE_HISTORY.read(destination.current())
    return history.selectExpr(
        "asset", "ts", "exh_l", "extras['fuel_per_load'] AS fuel_per_load"
    )


def stream_archive_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge incoming archives into the history and summarise each export's contribution.

    The history starts empty. Returns one row per engine and export, excluding superseded samples.
    """
    release = _run_stream_to_completion(
        telemetry.ingest_archives, spark, folder, output
    ).current()
    return (
        telemetry.LIVE_HISTORY.read(release)
        .groupBy("asset", "export_id")
        .agg(
            F.count("*").alias("n_samples"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.avg("load_pct").alias("mean_load"),
        )
    )


def stream_alert_dedupe(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate streamed alerts against all previously seen alerts, regardless of age."""
    release = _run_stream_to_completion(
        alerts.append_new_alerts, spark, folder, output
    ).current()
    return (
        alerts.LIVE_ALERTS.read(release).dropna(subset="added_in").select(*ALERTS.names)
    )


def stream_alert_dedupe_bounded(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate streamed alerts with bounded state, at the cost of dropping very late ones.

    The watermark trails the newest alert by 45 days. Older alerts are dropped.
    """
    release = _run_stream_to_completion(
        alerts.drop_recent_repeats, spark, folder, output
    ).current()
    return alerts.RECENT_ALERTS.read(release)


def stream_alert_bursts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the one-hour sliding windows in which an engine raised five or more alerts.

    Windows slide every 15 minutes, so a single burst appears in several rows.
    """
    return alerts.BURSTS.read(
        _run_stream_to_completion(alerts.flag_bursts, spark, folder, output).current()
    )


def stream_alert_context(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Join the alert and telemetry streams to get operating conditions around each severe alert.

    Samples match from 15 minutes before the alert to 15 minutes after. Unmatched alerts are kept.
    """
    release = _run_stream_to_completion(
        alerts.match_alerts_with_telemetry, spark, folder, output
    ).current()
    return alerts.CONTEXT.read(release)


def stream_latest_readings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track the latest reading per engine and channel.

    Each channel has its own timestamp. Nulls and late samples never overwrite a reading.
    """
    release = _run_stream_to_completion(
        monitoring.track_latest_readings, spark, folder, output
    ).current()
    return monitoring.LATEST_READINGS.read(release)


def stream_maintenance_forecast(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the maintenance forecast from streaming telemetry."""
    options = ForecastOptions(RUN_DATE)
    destination = _run_stream_to_completion(
        monitoring.track_forecast, spark, folder, output, forecast=options
    )
    return monitoring.LIVE_FORECAST.read(destination.current())


def stream_trend_status(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the monthly drift statuses as telemetry streams in and baselines change."""
    release = _run_stream_to_completion(
        monitoring.track_trend_status, spark, folder, output
    ).current()
    return monitoring.LIVE_STATUS.read(release)


def stream_run_sessions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track each engine's run sessions, merging them across micro-batches and restarts."""
    release = _run_stream_to_completion(
        monitoring.track_run_sessions, spark, folder, output
    ).current()
    return monitoring.SESSIONS.read(release).drop("mean_load", "fuel_used")
