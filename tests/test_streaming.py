"""Test stream/batch parity across arrival orders, micro-batch boundaries, restarts and replays."""

import random
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from keelwatch.queries import sql, streams
from keelwatch.schemas import TELEMETRY
from keelwatch.sinks.destination import Destination
from keelwatch.sinks.partitioned import LiveTable, record_partitioning
from keelwatch.sources.tables import FleetTables
from keelwatch.streaming import alerts, monitoring
from keelwatch.streaming.runner import StreamOptions
from tests.builders import (
    build_zip_archive,
    build_arrow_table,
    parse_ts,
    build_log_file,
    collect_sorted_rows,
    table,
    write_input_tables,
)
from tests.comparing import assert_same_rows, run_sql

STREAMED_TABLES = {
    "stream_telemetry_upsert": ["log_rows"],
    "stream_derived_channels": ["log_rows"],
    "stream_alert_dedupe": ["alert_rows"],
    "stream_alert_bursts": ["stored_alerts"],
    "stream_alert_context": ["stored_alerts", "engine_history"],
    "stream_latest_readings": ["engine_history"],
    "stream_maintenance_forecast": ["engine_history"],
    "stream_trend_status": ["engine_history"],
    "stream_run_sessions": ["engine_history"],
}


def append_table_file(base_dir, table_name, rows):
    """Append rows to a table as a new Parquet file."""
    table_dir = base_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        build_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def split_into_shuffled_batches(rows):
    """Shuffle rows into two large batches and a small one that touches only some partitions."""
    random.Random(3).shuffle(rows)
    return rows[5::2], rows[6::2], rows[:5]


def test_late_samples_merge_and_split_sessions(spark, tmp_path):
    input_dir = write_input_tables(tmp_path / "in", engine_history=None)
    destination = Destination(spark, str(tmp_path / "out"))
    options = StreamOptions(files_per_batch=1, period="week", buckets=3)

    def ingest_and_get_session_sizes(*samples):
        append_table_file(
            tmp_path / "in",
            "engine_history",
            [("A", parse_ts(ts), 50.0, rpm) for ts, rpm in samples],
        )
        monitoring.track_run_sessions(
            FleetTables(spark, input_dir), destination, options
        ).awaitTermination()
        sessions_df = monitoring.SESSIONS.read(destination.current()).orderBy(
            "start_ts"
        )
        return [session.n_samples for session in sessions_df.collect()]

    assert ingest_and_get_session_sizes(
        ("2024-03-31 23:00", 900.0), ("2024-04-01 01:00", 900.0)
    ) == [1, 1]
    assert ingest_and_get_session_sizes(("2024-04-01 00:00", 900.0)) == [3]
    assert ingest_and_get_session_sizes(("2024-03-31 23:30", 0.0)) == [1, 2]


def test_upsert_rewrites_only_partitions_with_replaced_rows_and_compacts_small_appends(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("keelwatch.sinks.destination._CROWDED", 4)
    live_table = LiveTable("live", TELEMETRY, "ts")
    destination = Destination(spark, str(tmp_path))

    def upsert(load, *timestamps):
        updates_df = table(
            spark, "engine_history", [("A", parse_ts(ts), load) for ts in timestamps]
        )
        with destination.publishing() as draft:
            record_partitioning(draft, "month", 1)
            live_table.replace(draft, updates_df.select("asset", "ts"), updates_df)
            draft.append_table("log", updates_df)
        return [
            draft.table_folders("live", [f"2024-0{month}-01_0"]) for month in (1, 2)
        ]

    bulk_timestamps = [
        f"2024-01-01 00:{second // 60:02d}:{second % 60:02d}" for second in range(3600)
    ]
    january_dirs, february_dirs = upsert(
        1.0, *bulk_timestamps, "2024-02-01", "2024-02-02"
    )
    appended_dirs, rewritten_dirs = upsert(2.0, "2024-01-02", "2024-02-02")
    assert appended_dirs[:-1] == january_dirs and not set(rewritten_dirs) & set(
        february_dirs
    )
    assert [len(upsert(2.0, day)[0]) for day in ("2024-01-03", "2024-01-04")] == [3, 4]
    compacted_dirs, unchanged_dirs = upsert(3.0, "2024-03-01")
    assert compacted_dirs[:-1] == january_dirs and unchanged_dirs == rewritten_dirs

    release = destination.current()
    loads = [row.load_pct for row in live_table.read(release).orderBy("ts").collect()]
    assert loads == [*[1] * 3600, 2, 2, 2, 1, 2, 3]
    assert (release.table("log").count(), len(release.table_folders("log"))) == (
        3607,
        2,
    )


def test_new_archives_are_ingested_exactly_once(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "in", export_files=None, asset_registry=[(1, "ENG00001")]
    )

    def ingest(export_id, payload, filename="logs.zip"):
        upload_path = tmp_path / f"in/uploads/export_id={export_id}" / filename
        upload_path.parent.mkdir(parents=True)
        upload_path.write_bytes(payload)
        summary_df = streams.stream_archive_ingest(
            spark, input_dir, str(tmp_path / "out")
        )
        return collect_sorted_rows(summary_df, "export_id", "n_samples", "mean_load")

    def build_log_archive(*lines):
        return build_zip_archive(
            {"ENG00001.csv": build_log_file(["Sample Time", "Load"], *lines)}
        )

    assert ingest(2, build_log_archive(["3/9/24 1:00", "20"], ["never", "1"])) == [
        (2, 1, 20)
    ]
    assert ingest(3, b"made-up junk") == [(2, 1, 20)]
    assert ingest(4, b"") == [(2, 1, 20)]
    assert ingest(5, build_log_archive(["3/9/24 1:00", "50"]), "_hidden.zip") == [
        (2, 1, 20)
    ]
    assert ingest(
        1, build_log_archive(["3/9/24 1:00", "10"], ["7/9/24 1:00", "30"])
    ) == [(1, 1, 30), (2, 1, 20)]
    release = Destination(spark, str(tmp_path / "out")).current()
    assert collect_sorted_rows(release.table("unreadable_logs"), "export_id") == [
        (3,),
        (4,),
        (5,),
    ]
    assert collect_sorted_rows(release.table("rejected_lines"), "cells") == [
        (["never", "1"],)
    ]


def test_bounded_dedupe_drops_only_duplicates_and_very_late_alerts(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "in",
        alert_rows=None,
        alert_summaries=[(1, "ENG00001", 1)],
        asset_registry=[(1, "ENG00001")],
    )

    def ingest_and_get_codes(*new_alerts):
        rows = [
            (1, "ENG00001", ts and parse_ts(ts), None, None, code)
            for ts, code in new_alerts
        ]
        append_table_file(tmp_path / "in", "alert_rows", rows)
        deduplicated_df = streams.stream_alert_dedupe_bounded(
            spark, input_dir, str(tmp_path / "out")
        )
        return sorted(alert.code for alert in deduplicated_df.collect())

    first_alert = ("2024-10-01 00:00:00.100", "first")
    future_alert = ("2099-01-01", "future")
    assert ingest_and_get_codes(
        first_alert, ("2024-10-01 00:00:00.900", "first"), future_alert
    ) == ["first", "future"]
    second_batch = [
        first_alert,
        ("2024-09-01", "late"),
        ("2024-01-01", "too late"),
        (None, "untimed"),
    ]
    assert ingest_and_get_codes(*second_batch) == ["first", "future", "late", "untimed"]
    third_batch = [*second_batch, future_alert, ("2024-10-02", "next")]
    assert ingest_and_get_codes(*third_batch) == [
        "first",
        "future",
        "late",
        "next",
        "untimed",
    ]


def test_running_stream_ingests_alert_rows_and_summaries_in_either_order(
    spark, tmp_path
):
    omitted_tables = {"alert_rows": None, "alert_summaries": None}
    input_dir = write_input_tables(
        tmp_path / "in", asset_registry=[(1, "ENG00001")], **omitted_tables
    )
    destination = Destination(spark, str(tmp_path / "out"))

    def build_rows(export_id):
        return [(export_id, "ENG00001", None, None, None, str(export_id))]

    def ingest_and_get_codes(table_name, rows):
        # Stage the file and rename it atomically so the stream never reads a partial write.
        append_table_file(tmp_path, table_name, rows)
        (tmp_path / f"{table_name}.parquet/0.parquet").rename(
            f"{input_dir}/{table_name}.parquet/{uuid4().hex}"
        )
        query.processAllAvailable()
        return [
            code
            for (code,) in collect_sorted_rows(
                alerts.LIVE_ALERTS.read(destination.current()), "code"
            )
        ]

    for name in omitted_tables:
        append_table_file(tmp_path / "in", name, [])
    options = StreamOptions("100 milliseconds")
    query = alerts.append_new_alerts(
        FleetTables(spark, input_dir), destination, options
    )
    try:
        assert ingest_and_get_codes("alert_summaries", [(1, "ENG00001", 1)]) == []
        assert ingest_and_get_codes(
            "alert_rows", build_rows(1) + build_rows(2) + build_rows(3)
        ) == ["1"]
        assert ingest_and_get_codes(
            "alert_summaries", [(2, "ENG00001", 1), (3, "ENG00001")]
        ) == ["1", "2"]
    finally:
        query.stop()
    assert destination.current().table("live_alerts_waiting").isEmpty()


def test_bounded_dedupe_processes_backlog_without_data_loss(spark, awkward_fleet):
    expected = run_sql(awkward_fleet, sql.load_statement("dedupe_alerts"))
    assert_same_rows(
        streams.stream_alert_dedupe_bounded(spark, awkward_fleet), expected
    )
