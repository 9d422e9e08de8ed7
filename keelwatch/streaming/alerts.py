"""Streaming jobs for alert deduplication, burst detection and telemetry enrichment."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelwatch import scratch
from keelwatch.functions.clock import DAY, day_of, epoch_seconds, seconds_interval
from keelwatch.operators import alert_context
from keelwatch.operators.alert_patterns import (
    BURST_THRESHOLD,
    merge_window_counts,
    count_in_sliding_windows,
)
from keelwatch.operators.alerts import clean_alerts, filter_to_selected_sheets
from keelwatch.operators.relational import join_lookup
from keelwatch.schemas import (
    ALERTS,
    DOUBLE,
    LONG,
    TELEMETRY,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from keelwatch.session import run_concurrently
from keelwatch.sinks.destination import Destination, Draft, Release
from keelwatch.sinks.partitioned import LiveTable
from keelwatch.sources.tables import FleetTables
from keelwatch.streaming.runner import StreamOptions, publish_batches, initialize_table

# ``added_in`` is the release that inserted the alert, or null for pre-existing stored alerts.
LIVE_ALERTS = LiveTable(
    "live_alerts", build_schema(ALERTS, added_in=LONG), time_column="ts"
)
RECENT_ALERTS = LiveTable("recent_alerts", ALERTS, time_column="ts")
BURSTS = LiveTable(
    "alert_bursts",
    build_schema(
        asset=STRING,
        window_start=TIMESTAMP_NTZ,
        n_alerts=LONG,
        n_high=LONG,
        first_ts=TIMESTAMP_NTZ,
        last_ts=TIMESTAMP_NTZ,
    ),
    time_column="window_start",
)
_HOURLY_ALERTS = LiveTable("alert_hours", BURSTS.schema, BURSTS.time_column)
_MIN_MAX_TYPES = dict.fromkeys(
    ("max_load", "max_coolant_temp", "min_oil_press"), DOUBLE
)
CONTEXT = LiveTable(
    "alert_context",
    build_schema(
        asset=STRING, ts=TIMESTAMP_NTZ, code=STRING, n_samples=LONG, **_MIN_MAX_TYPES
    ),
    time_column="ts",
)
_CONTEXT_SAMPLES = LiveTable(
    "context_samples",
    build_schema(
        asset=STRING,
        ts=TIMESTAMP_NTZ,
        load_pct=DOUBLE,
        coolant_temp=DOUBLE,
        oil_press=DOUBLE,
    ),
    time_column="ts",
)


def _start_clean_alert_stream(
    name: str,
    tables: FleetTables,
    destination: Destination,
    process_alerts: Callable[[Draft, DataFrame], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that cleans and stages each batch's alerts, then calls ``process_alerts``.

    Rows are buffered in a table until their export has a summary. Summaries are reloaded for each
    batch, and are streamed only so that a late-arriving summary triggers a batch.
    """
    alert_rows = tables.stream("alert_rows", options.files_per_batch)
    buffer_table = f"{name}_waiting"
    combined_stream = alert_rows.unionByName(
        tables.stream("alert_summaries").select("export_id"), True
    )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        summaries = tables.as_of_now("alert_summaries")
        pending = draft.table(buffer_table, alert_rows.schema).union(
            batch.filter("unit_name IS NOT NULL")
        )

        def process_selected_rows() -> None:
            selected = filter_to_selected_sheets(pending, summaries)
            alerts = clean_alerts(
                selected, tables["asset_registry"], tables["invalid_values"]
            )
            process_alerts(draft, scratch.stage(alerts.distinct(), "clean-alerts"))

        def buffer_unmatched_rows() -> None:
            summary_export_ids = summaries.select("export_id")
            unmatched = join_lookup(
                pending, summary_export_ids, ["export_id"], "left_anti", "sample_time"
            )
            draft.write_table(buffer_table, unmatched)

        run_concurrently(draft.spark, process_selected_rows, buffer_unmatched_rows)

    return publish_batches(
        name, combined_stream, destination, process_batch, options, staged=False
    )


def _filter_new_alerts(
    release: Release, table: LiveTable, alerts: DataFrame
) -> DataFrame:
    """Return the alerts that are not already in the table.

    Only stored alerts with a matching asset, code and day are shuffled.
    """
    # A struct join key makes the comparison null-safe, so null days match each other.
    join_key = F.struct("asset", "code", day_of("ts").alias("day")).alias("near")
    stored = table.read(release, table.parts_of(release, alerts)).select(
        join_key, *alerts.columns
    )
    candidates = join_lookup(
        stored, alerts.select(join_key).distinct(), ["near"], "left_semi", "ts"
    )
    return alerts.subtract(candidates.drop("near"))


def append_new_alerts(
    tables: FleetTables,
    destination: Destination,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Append unseen alerts to ``live_alerts``, which is initialized from the stored alerts.

    Each batch is deduplicated against the table itself, reading only the partitions it overlaps.
    This detects duplicates of any age without accumulating state on the executors.
    """
    initialize_table(LIVE_ALERTS, destination, tables["stored_alerts"], options)

    def process_alerts(draft: Draft, alerts: DataFrame) -> None:
        new_alerts = _filter_new_alerts(draft, LIVE_ALERTS, alerts)
        LIVE_ALERTS.append(
            draft, new_alerts.withColumn("added_in", F.lit(draft.manifest.number))
        )

    return _start_clean_alert_stream(
        LIVE_ALERTS.name, tables, destination, process_alerts, options
    )


def drop_recent_repeats(
    tables: FleetTables,
    destination: Destination,
    options: StreamOptions = StreamOptions(),
    horizon_days: int = 45,
) -> StreamingQuery:
    """Write deduplicated alerts to ``recent_alerts``, dropping those older than the watermark.

    The watermark trails the latest event time of earlier batches by ``horizon_days``. Alerts with
    a null timestamp, or one over a day in the future, are also written once but don't advance it.
    Spark's built-in watermark would advance on any timestamp, so this one is tracked in the
    release manifest instead.
    """
    event_seconds = epoch_seconds(F.col("ts"))
    watermark_key = f"horizon of {RECENT_ALERTS.name}"

    def process_alerts(draft: Draft, alerts: DataFrame) -> None:
        watermark = F.lit(draft.manifest.notes.get(watermark_key)).cast("long")
        on_time_alerts = alerts.filter(~(event_seconds < watermark).eqNullSafe(True))
        RECENT_ALERTS.append(
            draft, _filter_new_alerts(draft, RECENT_ALERTS, on_time_alerts)
        )
        max_event_seconds = F.max(
            F.when(event_seconds <= F.unix_timestamp() + DAY, event_seconds)
        )
        next_watermark = F.greatest(watermark, max_event_seconds - horizon_days * DAY)
        draft.manifest.notes[watermark_key] = alerts.agg(next_watermark).first()[0]

    return _start_clean_alert_stream(
        RECENT_ALERTS.name, tables, destination, process_alerts, options
    )


def flag_bursts(
    tables: FleetTables,
    destination: Destination,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain ``alert_bursts``. Counts only increase, so a burst never needs to be retracted.

    Each batch's counts are merged into a table of all hourly windows, so executors hold no state.
    """
    merge_keys = ["asset", "window_start"]

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        return scratch.stage(merge_window_counts(counts), "hour-totals")

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        counts = scratch.stage(
            count_in_sliding_windows(batch), "hour-counts", draft.spark
        )
        totals = _HOURLY_ALERTS.merge(draft, counts, merge_keys, aggregate_counts)
        bursts = totals.filter(F.col("n_alerts") >= BURST_THRESHOLD)
        BURSTS.replace(draft, bursts.select(*merge_keys), bursts)

    alerts = tables.stream("stored_alerts", options.files_per_batch)
    alerts = alerts.select("asset", "ts", "severity")
    return publish_batches(
        BURSTS.name, alerts, destination, process_batch, options, staged=False
    )


def _read_context_rows(
    release: Release, table: LiveTable, events: DataFrame
) -> DataFrame:
    """Read a table's rows for each asset and day that overlaps an event's context window."""
    context_interval = seconds_interval(alert_context.CONTEXT_SECONDS)
    window_bounds = events.withColumn(
        "ts",
        F.explode(
            F.array(F.col("ts") - context_interval, F.col("ts") + context_interval)
        ),
    )
    asset_days = window_bounds.select("asset", day_of("ts").alias("day")).distinct()
    stored = table.read(release, table.parts_of(release, window_bounds)).withColumn(
        "day", day_of("ts")
    )
    return stored.join(asset_days, asset_days.columns, "left_semi").drop("day")


def match_alerts_with_telemetry(
    tables: FleetTables,
    destination: Destination,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain ``alert_context``, regardless of whether alerts or telemetry arrive first.

    A stream-stream join that never drops late rows would need unbounded state for both sides.
    Instead, samples are stored in a table and each batch recomputes the alerts on affected days.
    """
    files_per_batch = options.files_per_batch
    alerts = alert_context.select_severe_events(
        tables.stream("stored_alerts", files_per_batch)
    )
    samples = tables.stream("engine_history", files_per_batch).to(
        _CONTEXT_SAMPLES.schema
    )
    is_alert = F.col("code").isNotNull()

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        _CONTEXT_SAMPLES.append(draft, batch.filter(~is_alert))
        existing_alerts = _read_context_rows(draft, CONTEXT, batch).select(
            *alerts.columns
        )
        new_alerts = batch.filter(is_alert).select(*alerts.columns)
        affected_alerts = scratch.stage(
            existing_alerts.union(new_alerts).distinct(), "stale-alerts"
        )
        context_samples = _read_context_rows(draft, _CONTEXT_SAMPLES, affected_alerts)
        conditions = alert_context.select_condition_samples(
            context_samples.to(TELEMETRY)
        )
        CONTEXT.replace(
            draft,
            affected_alerts,
            alert_context.summarize_conditions_around(affected_alerts, conditions),
        )

    combined_stream = alerts.unionByName(
        samples.dropna(subset="ts"), allowMissingColumns=True
    )
    return publish_batches(
        CONTEXT.name, combined_stream, destination, process_batch, options
    )
