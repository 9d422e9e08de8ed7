"""Streaming jobs that update reports from ``engine_history``, including arbitrarily late samples.

The sums, minimums and maximums behind the reports are stored in tables keyed by asset and day or
month. Each micro-batch merges in its own aggregates and recomputes reports only for its assets.
The only executor state is the latest reading per asset and channel, which doesn't grow over time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelwatch import schemas, scratch
from keelwatch.channels import COUNTERS
from keelwatch.functions.clock import DAY, day_of, seconds_interval
from keelwatch.operators import activity, trends, usage
from keelwatch.operators.maintenance import ForecastOptions, forecast_services
from keelwatch.operators.relational import join_lookup
from keelwatch.operators.sensors import latest_readings
from keelwatch.operators.trends import TrendOptions
from keelwatch.plans.reports import load_service_book
from keelwatch.schemas import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, build_schema
from keelwatch.sinks.destination import Destination, Draft
from keelwatch.sinks.partitioned import LiveTable
from keelwatch.sources.tables import FleetTables
from keelwatch.streaming.runner import StreamOptions, publish_batches

LATEST_READINGS = LiveTable(
    "latest_readings",
    build_schema(asset=STRING, channel=STRING, ts=TIMESTAMP_NTZ, reading=DOUBLE),
)
LIVE_FORECAST = LiveTable("live_forecast", schemas.FORECAST)
LIVE_STATUS = LiveTable("live_status", schemas.STATUS)
SESSIONS = LiveTable(
    "run_sessions",
    build_schema(
        asset=STRING,
        start_ts=TIMESTAMP_NTZ,
        end_ts=TIMESTAMP_NTZ,
        n_samples=LONG,
        mean_load=DOUBLE,
        max_load=DOUBLE,
        fuel_used=DOUBLE,
    ),
    time_column="end_ts",
)


def track_latest_readings(
    tables: FleetTables,
    destination: Destination,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Upsert the latest reading for each asset and channel into ``latest_readings``."""

    def process_batch(draft: Draft, updates: DataFrame) -> None:
        LATEST_READINGS.replace(draft, updates.select("asset", "channel"), updates)

    samples = tables.stream("engine_history", options.files_per_batch)
    return publish_batches(
        LATEST_READINGS.name,
        latest_readings(samples),
        destination,
        process_batch,
        options,
    )


def track_forecast(
    tables: FleetTables,
    destination: Destination,
    options: StreamOptions = StreamOptions(),
    forecast: ForecastOptions | None = None,
) -> StreamingQuery:
    """Maintain ``live_forecast``. The as-of date defaults to each batch's processing date."""
    samples = tables.stream("engine_history", options.files_per_batch)
    service_book = load_service_book(tables)

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        ranges = scratch.stage(
            usage.compute_counter_ranges(batch), "counter-ranges", draft.spark
        )
        ranges_table = LiveTable(
            "counter_ranges", ranges.schema, time_column="usage_date"
        )
        ranges_table.merge(draft, ranges, ["asset", "usage_date"], usage.joined_ranges)
        assets = ranges.select("asset").distinct()
        profile = usage.compute_usage_profile(
            usage.compute_usage_from_ranges(ranges_table.read_assets(draft, assets))
        )
        LIVE_FORECAST.replace(
            draft,
            assets,
            forecast_services(profile, service_book, forecast or ForecastOptions()),
        )

    counters = samples.select("asset", "ts", *COUNTERS)
    return publish_batches(
        LIVE_FORECAST.name, counters, destination, process_batch, options, staged=False
    )


def track_trend_status(
    tables: FleetTables,
    destination: Destination,
    options: StreamOptions = StreamOptions(),
    trend: TrendOptions = TrendOptions(),
) -> StreamingQuery:
    """Maintain ``live_status``, re-evaluating earlier months when a baseline changes."""

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        totals = scratch.stage(
            trends.compute_monthly_totals(batch, trend), "totals", draft.spark
        )
        totals_table = LiveTable("monthly_totals", totals.schema, time_column="month")
        totals_table.merge(
            draft, totals, [*trends.BY_MONTH, "parameter"], trends.added_up_by_month
        )
        assets = totals.select("asset").distinct()
        status = trends.compute_monthly_status(
            totals_table.read_assets(draft, assets), trend
        )
        LIVE_STATUS.replace(draft, assets, status)

    samples = tables.stream("engine_history", options.files_per_batch)
    return publish_batches(
        LIVE_STATUS.name, samples, destination, process_batch, options, staged=False
    )


def _rebuild_affected_sessions(
    draft: Draft, partial_sessions_table: LiveTable, changed_days: DataFrame
) -> None:
    """Rebuild the sessions within the maximum session gap of each asset's changed date range."""
    day_start = F.col("day").cast(TIMESTAMP_NTZ)
    max_gap = activity.RUN_SESSIONS.max_gap
    changed_ranges = changed_days.groupBy("asset").agg(
        (F.min(day_start) - seconds_interval(max_gap)).alias("since"),
        (F.max(day_start) + seconds_interval(DAY + max_gap)).alias("until"),
    )
    stored = SESSIONS.read_onwards(
        draft, changed_ranges.withColumn("end_ts", F.col("since"))
    )
    affected_sessions = stored.join(changed_ranges, "asset").filter(
        "end_ts >= since AND start_ts <= until"
    )
    affected_sessions = scratch.stage(
        affected_sessions.select("asset", "start_ts", "end_ts"), "touched-sessions"
    )
    rebuild_ranges = changed_ranges.union(affected_sessions).groupBy("asset")
    rebuild_ranges = rebuild_ranges.agg(
        F.min("since").alias("since"), F.max("until").alias("until")
    )
    partial_sessions = partial_sessions_table.read_onwards(
        draft, rebuild_ranges.withColumn("day", day_of("since"))
    )
    partials_in_range = partial_sessions.join(rebuild_ranges, "asset").filter(
        "start_ts >= since AND end_ts <= until"
    )
    SESSIONS.replace(
        draft, affected_sessions, activity.merge_partial_sessions(partials_in_range)
    )


def track_run_sessions(
    tables: FleetTables,
    destination: Destination,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain ``run_sessions``, including sessions that are still open.

    A late-arriving stop can split a session, which session windows don't support. Instead, samples
    are stored in a table. Each batch rebuilds the partial sessions for its affected days, then
    merges them with adjacent ones.
    """
    samples = activity.select_session_samples(
        tables.stream("engine_history", options.files_per_batch)
    )
    samples_table = LiveTable("session_samples", samples.schema, time_column="ts")

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        samples_table.append(draft, batch)
        changed_days = scratch.stage(
            batch.select("asset", day_of("ts").alias("day")).distinct(), "days"
        )
        stored_samples = samples_table.read(
            draft, samples_table.parts_of(draft, batch)
        ).withColumn("day", day_of("ts"))
        partial_sessions = activity.build_partial_sessions(
            join_lookup(stored_samples, changed_days, changed_days.columns, "left_semi")
        )
        partial_sessions_table = LiveTable(
            "session_pieces", partial_sessions.schema.toNullable(), time_column="day"
        )
        partial_sessions_table.replace(draft, changed_days, partial_sessions)
        _rebuild_affected_sessions(draft, partial_sessions_table, changed_days)

    return publish_batches(SESSIONS.name, samples, destination, process_batch, options)
