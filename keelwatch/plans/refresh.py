"""End-to-end refresh: processes a fleet's uploads and publishes all outputs in one release."""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch import filesystem
from keelwatch.operators.maintenance import ForecastOptions
from keelwatch.operators.trends import TrendOptions
from keelwatch.plans.alerts import publish_alerts_from_uploads
from keelwatch.plans.reports import publish_forecast, publish_trends, load_service_book
from keelwatch.plans.telemetry import (
    HistoryOptions,
    export_history,
    get_extra_columns,
    publish_history_from_uploads,
)
from keelwatch.schemas import ALERTS, HISTORY, STRING, TIMESTAMP_NTZ, build_schema
from keelwatch.session import run_concurrently
from keelwatch.sinks import exports
from keelwatch.sinks.destination import Destination, Draft, Release
from keelwatch.sources.frames import create_empty_df
from keelwatch.sources.tables import FleetTables

_REQUIRED_TABLES = (
    "export_files",
    "asset_registry",
    "asset_rules",
    "header_aliases",
    "invalid_values",
    "service_plans",
    "service_records",
)


@dataclass(frozen=True)
class RefreshOptions:
    """Options for a refresh and each of its jobs.

    ``rebuild`` recomputes the outputs from the uploads alone. If ``trends`` is None, the trend
    outputs aren't recomputed. ``prune`` calls ``Destination.prune`` at the end of the run.
    """

    rebuild: bool = False
    trends: TrendOptions | None = TrendOptions()
    history: HistoryOptions = HistoryOptions()
    forecast: ForecastOptions = field(default_factory=ForecastOptions)
    prune: bool = False


@contextmanager
def noting_run(
    draft: Draft, history: str, uploads: DataFrame, options: RefreshOptions
) -> Iterator[RefreshOptions]:
    """Yield the effective options, then record a fingerprint of the ``history`` table and its inputs.

    If the table is unchanged since a run with the same inputs, this is a rerun and retention is
    skipped. Merging the same samples is idempotent, but they would have moved the retention cutoff.
    """
    upload_hash = F.xxhash64("file_id", "export_id", "kind", "upload_name").cast(
        "decimal(38, 0)"
    )
    inputs = uploads.agg(F.sum(upload_hash)).first()[0], options.history.retention_days

    def compute_fingerprint() -> str:
        folders = sorted(draft.manifest.tables.get(history, {}).items())
        return hashlib.sha256(repr((inputs, folders)).encode()).hexdigest()

    note_key = f"last refresh of {history}"
    is_rerun = draft.manifest.notes.get(note_key) == compute_fingerprint()
    no_retention_options = replace(
        options, history=replace(options.history, retention_days=None)
    )
    yield no_retention_options if is_rerun else options
    draft.manifest.notes[note_key] = compute_fingerprint()


def _load_stored_tables(
    draft: Draft, tables: FleetTables, rebuild: bool
) -> tuple[DataFrame | None, DataFrame]:
    """Return the stored history (None if the published table can be merged into) and alerts."""
    if rebuild:
        return create_empty_df(draft.spark, HISTORY), create_empty_df(
            draft.spark, ALERTS
        )
    published_tables = draft.manifest.tables
    alerts = (
        draft.table("alerts", ALERTS)
        if "alerts" in published_tables
        else tables["stored_alerts"]
    )
    if "history" not in published_tables:
        return tables["engine_history"], alerts
    return (
        None if draft.is_partitioned("history") else draft.table("history", HISTORY)
    ), alerts


def _refresh_telemetry(
    draft: Draft,
    tables: FleetTables,
    stored_history: DataFrame | None,
    options: RefreshOptions,
) -> None:
    has_new_samples = publish_history_from_uploads(
        draft, tables, stored_history, options.history
    )
    history = draft.table("history", HISTORY)
    jobs = [
        lambda: export_history(
            draft, history, get_extra_columns(tables, options.history)
        )
    ]
    if has_new_samples:
        jobs.append(
            lambda: publish_forecast(
                draft, history, load_service_book(tables), options.forecast
            )
        )
        if options.trends:
            jobs.append(lambda: publish_trends(draft, history, options.trends))
    run_concurrently(draft.spark, *jobs)


def _refresh_alerts(
    draft: Draft, tables: FleetTables, stored_alerts: DataFrame
) -> None:
    publish_alerts_from_uploads(draft, tables, stored_alerts)
    exports.ALERTS.write(draft, draft.table("alerts", ALERTS))


def refresh(
    tables: FleetTables, destination: Destination, options: RefreshOptions | None = None
) -> Release:
    """Merge the uploads into the history and alerts, and publish all outputs as one release.

    The forecast and trends are recomputed only if the uploads contain a clean sample. A missing
    input table fails the run before anything is written.
    """
    options = options or RefreshOptions()
    tables.require(*_REQUIRED_TABLES)
    with (
        destination.publishing() as draft,
        noting_run(
            draft, "history", tables["export_files"], options
        ) as effective_options,
    ):
        history, alerts = _load_stored_tables(draft, tables, options.rebuild)
        if options.rebuild:
            draft.discard("forecast", "forecast_gaps", "baseline", "monthly", "status")
        run_concurrently(
            draft.spark,
            lambda: _refresh_telemetry(draft, tables, history, effective_options),
            lambda: _refresh_alerts(draft, tables, alerts),
        )
    if options.prune:
        destination.prune()
    return destination.current()


def _summarize_outputs(release: Release, outputs: dict[str, DataFrame]) -> DataFrame:
    combined_df = create_empty_df(
        release.spark, build_schema(output_name=STRING, asset=STRING, ts=TIMESTAMP_NTZ)
    )
    for name, df in outputs.items():
        combined_df = combined_df.union(
            df.withColumn("output_name", F.lit(name)).to(combined_df.schema)
        )
    return combined_df.groupBy("output_name", "asset").agg(
        F.count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def summarize_exports(release: Release) -> DataFrame:
    """Return the row count and timestamp range per asset for each CSV export the run wrote."""
    return _summarize_outputs(
        release, {name: release.export(name) for name in release.renewed_exports()}
    )


def summarize_fixed_path_exports(destination: Destination) -> DataFrame:
    """Summarize the exports reporting tools currently see at each destination-relative ``csv_path``."""
    release = destination.current()
    paths = {name: destination.fixed_path(name) for name in release.manifest.exports}
    outputs = {
        n: release.export(n, filesystem.resolve_pointer(release.spark, p))
        for n, p in paths.items()
    }
    relative_dir = destination.fixed_path("").removeprefix(f"{destination.root}/")
    return _summarize_outputs(release, outputs).withColumn(
        "csv_path", F.concat(F.lit(relative_dir), "output_name")
    )
