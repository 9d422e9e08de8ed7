"""Telemetry job: merge raw logs and the stored history into a cleaned history table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from keelwatch import scratch
from keelwatch.operators import log_quality
from keelwatch.operators.derived import DerivedChannel, with_exhaust_diff
from keelwatch.operators.history import (
    RETENTION_DAYS,
    SAMPLE_KEY,
    upsert_samples,
    retain_recent,
)
from keelwatch.operators.layouts import (
    RawLogs,
    resolve_log_layouts,
    can_broadcast_lookups,
    split_logs,
)
from keelwatch.operators.registry import Blocklist
from keelwatch.operators.samples import (
    get_clean_samples,
    get_extra_channel_profiles,
    latest_samples,
    parse_lines,
    rejected_lines,
)
from keelwatch.schemas import HISTORY
from keelwatch.session import run_concurrently
from keelwatch.sinks import exports
from keelwatch.sinks.destination import Draft
from keelwatch.sinks.partitioned import LiveTable, record_partitioning
from keelwatch.sources.archives import read_logs
from keelwatch.sources.tables import FleetTables
from keelwatch.sources.uploads import build_quarantine_entries

HISTORY_TABLE = LiveTable("history", HISTORY, time_column="ts")


@dataclass(frozen=True)
class HistoryOptions:
    """Retention period for stored rows (None for unlimited) and derived channels for new samples."""

    retention_days: int | None = RETENTION_DAYS
    derived: Sequence[DerivedChannel] = ()


def resolve_fleet_layouts(logs: RawLogs, tables: FleetTables) -> DataFrame:
    """Resolve each log's layout using the fleet's settings."""
    registry = tables["asset_registry"]
    rules = tables["asset_rules"]
    can_broadcast = can_broadcast_lookups(registry, rules)
    engine_logs = split_logs(logs.files, rules, can_broadcast)
    return resolve_log_layouts(
        engine_logs, registry, rules, tables["header_aliases"], can_broadcast
    )


def parse_logs(
    logs: RawLogs, tables: FleetTables, derived_channels: Sequence[DerivedChannel] = ()
) -> tuple[DataFrame, DataFrame]:
    """Parse logs using the fleet's settings and return the parsed lines and staged layouts."""
    layouts = scratch.stage(resolve_fleet_layouts(logs, tables), "layouts")
    blocklist = Blocklist.named(tables["invalid_values"], "reading")
    return parse_lines(logs.lines, layouts, blocklist, derived_channels), layouts


def _write_history(
    draft: Draft,
    stored_history: DataFrame | None,
    samples: DataFrame,
    retention_days: int | None,
) -> None:
    record_partitioning(draft)
    if stored_history is None:
        new_samples = with_exhaust_diff(latest_samples(samples))
        HISTORY_TABLE.replace(
            draft, samples.select(*SAMPLE_KEY), new_samples, retention_days
        )
    else:
        draft.manifest.tables.pop(HISTORY_TABLE.name, None)
        HISTORY_TABLE.append(
            draft,
            upsert_samples(retain_recent(stored_history, retention_days), samples),
        )


def publish_history(
    draft: Draft,
    tables: FleetTables,
    logs: RawLogs,
    stored_history: DataFrame | None,
    options: HistoryOptions = HistoryOptions(),
) -> bool:
    """Write the merged ``history`` table and return whether the logs had any clean samples.

    If given, ``stored_history`` replaces the draft's history as the merge base. Otherwise, samples
    are upserted into the draft's history, rewriting only partitions with replaced or expired rows.
    Also writes ``rejected_lines``, ``unregistered_logs`` and ``missing_channels``, parsing the logs
    only once.
    """
    lines, layouts = parse_logs(logs, tables, options.derived)

    def write_samples() -> bool:
        parsed_lines = scratch.stage(lines, "parsed-lines")
        samples = get_clean_samples(parsed_lines)
        return run_concurrently(
            draft.spark,
            lambda: not samples.isEmpty(),
            lambda: _write_history(
                draft, stored_history, samples, options.retention_days
            ),
            lambda: draft.write_table("rejected_lines", rejected_lines(parsed_lines)),
        )[0]

    def write_reports() -> None:
        registry = tables["asset_registry"]
        aliases = tables["header_aliases"]
        draft.write_table(
            "unregistered_logs", log_quality.unregistered_logs(layouts, registry)
        )
        draft.write_table(
            "missing_channels",
            log_quality.find_missing_essential_channels(layouts, aliases),
        )

    return run_concurrently(draft.spark, write_samples, write_reports)[0]


def publish_history_from_uploads(
    draft: Draft,
    tables: FleetTables,
    stored_history: DataFrame | None,
    options: HistoryOptions = HistoryOptions(),
) -> bool:
    """Run ``publish_history`` on the uploaded logs and also write ``unreadable_logs``."""
    uploads = tables["export_files"]
    logs, unreadable_logs = read_logs(uploads)
    return run_concurrently(
        draft.spark,
        lambda: publish_history(draft, tables, logs, stored_history, options),
        lambda: draft.write_table(
            "unreadable_logs", build_quarantine_entries(unreadable_logs, uploads)
        ),
    )[0]


def get_extra_columns(tables: FleetTables, options: HistoryOptions) -> list[str]:
    """Return all configured extra channel names, so the CSV header is stable across runs."""
    channel_profiles = get_extra_channel_profiles(tables["header_aliases"]).collect()
    return [
        *(row.channel for row in channel_profiles),
        *(channel.name for channel in options.derived),
    ]


def export_history(
    draft: Draft, history: DataFrame, extra_columns: Sequence[str] = ()
) -> None:
    """Write the ``history`` CSV export."""
    draft.write_export(
        "history", exports.format_history_for_export(history, extra_columns)
    )
