"""Streams that keep the history up to date, with no late-data cutoff or retention limit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelwatch import scratch
from keelwatch.operators.derived import DerivedChannel, with_exhaust_diff
from keelwatch.operators.history import SAMPLE_KEY
from keelwatch.operators.layouts import RawLogs
from keelwatch.operators.samples import (
    get_clean_samples,
    latest_samples,
    rejected_lines,
)
from keelwatch.operators.timeline import drop_null_timestamps
from keelwatch.plans.telemetry import parse_logs
from keelwatch.schemas import BOOLEAN, HISTORY, INT, LONG, STRING, build_schema
from keelwatch.session import run_concurrently
from keelwatch.sinks.destination import Destination, Draft, Release
from keelwatch.sinks.partitioned import LiveTable
from keelwatch.sources.archives import read_logs
from keelwatch.sources.folders import UploadFolder
from keelwatch.sources.tables import FleetTables
from keelwatch.sources.uploads import build_quarantine_entries
from keelwatch.streaming.runner import StreamOptions, publish_batches, initialize_table

# Rows store their arrival order, so an older sample in a later batch cannot overwrite a newer one.
LIVE_HISTORY = LiveTable(
    "live_history",
    build_schema(
        HISTORY,
        export_id=LONG,
        is_child=BOOLEAN,
        upload=STRING,
        file_seq=INT,
        row_seq=LONG,
    ),
    time_column="ts",
)


def _upsert_logs(
    draft: Draft, tables: FleetTables, logs: RawLogs, derived: Sequence[DerivedChannel]
) -> None:
    parsed_df = scratch.stage(
        parse_logs(logs, tables, derived)[0], "parsed-lines", draft.spark
    )
    samples_df = with_exhaust_diff(get_clean_samples(parsed_df))
    run_concurrently(
        draft.spark,
        lambda: LIVE_HISTORY.merge(draft, samples_df, SAMPLE_KEY, latest_samples),
        lambda: draft.append_table("rejected_lines", rejected_lines(parsed_df)),
    )


def upsert_log_rows(
    tables: FleetTables,
    destination: Destination,
    options: StreamOptions = StreamOptions(),
    derived: Sequence[DerivedChannel] = (),
) -> StreamingQuery:
    """Upsert incoming ``log_rows`` into ``live_history``, initialized from the stored history."""
    stream_df = tables.stream("log_rows", options.files_per_batch)
    history_df = with_exhaust_diff(drop_null_timestamps(tables["engine_history"]))
    initialize_table(LIVE_HISTORY, destination, history_df, options)

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        _upsert_logs(draft, tables, RawLogs.from_rows(batch_df), derived)

    return publish_batches(
        "log_rows", stream_df, destination, process_batch, options, staged=False
    )


def _find_newly_skipped_files(release: Release, folder: UploadFolder) -> DataFrame:
    """Return quarantine entries for files the stream skips, excluding those already recorded."""
    skipped_df = folder.passed_over()
    quarantine_df = build_quarantine_entries(
        skipped_df.withColumn("problem", F.col("kind")), skipped_df
    )
    return quarantine_df.subtract(
        release.table("unreadable_logs", quarantine_df.schema)
    )


def ingest_archives(
    tables: FleetTables,
    destination: Destination,
    options: StreamOptions = StreamOptions(),
    derived: Sequence[DerivedChannel] = (),
) -> StreamingQuery:
    """Upsert each uploaded log archive into ``live_history`` exactly once.

    Unreadable files are recorded in ``unreadable_logs``. The check for files that Spark's file
    source skips runs at startup and on every micro-batch.
    """
    uploads_df = tables.stream("export_files", options.files_per_batch)
    folder = tables.upload_folder()
    if (
        folder
        and not (
            skipped_df := _find_newly_skipped_files(destination.current(), folder)
        ).isEmpty()
    ):
        with destination.publishing() as draft:
            draft.append_table("unreadable_logs", skipped_df)

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        batch_df = folder.with_kinds(batch_df) if folder else batch_df
        logs, unreadable_df = read_logs(batch_df)
        quarantine_df = build_quarantine_entries(unreadable_df, batch_df)
        if folder:
            quarantine_df = quarantine_df.union(
                _find_newly_skipped_files(draft, folder)
            )
        run_concurrently(
            draft.spark,
            lambda: _upsert_logs(draft, tables, logs, derived),
            lambda: draft.append_table("unreadable_logs", quarantine_df),
        )

    return publish_batches(
        "archives", uploads_df, destination, process_batch, options, staged=False
    )
