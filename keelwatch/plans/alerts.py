"""Alert job: cleans alerts from exported sheets and merges them into the stored alert history."""

from pyspark.sql import DataFrame

from keelwatch.operators.alerts import (
    clean_alerts,
    merge_alerts,
    find_unregistered_units,
)
from keelwatch.session import run_concurrently
from keelwatch.sinks.destination import Draft
from keelwatch.sources.tables import FleetTables
from keelwatch.sources.uploads import build_quarantine_entries
from keelwatch.sources.workbooks import read_alert_workbooks


def publish_alerts(
    draft: Draft,
    tables: FleetTables,
    selected_rows: DataFrame,
    summaries: DataFrame,
    stored_alerts: DataFrame,
) -> None:
    """Write the merged ``alerts``, even if there are no new ones, and ``unregistered_units``."""
    registry = tables["asset_registry"]

    def write_alerts() -> None:
        new_alerts = clean_alerts(selected_rows, registry, tables["invalid_values"])
        draft.write_table("alerts", merge_alerts(stored_alerts, new_alerts))

    unregistered_units = find_unregistered_units(selected_rows, summaries, registry)
    run_concurrently(
        draft.spark,
        write_alerts,
        lambda: draft.write_table("unregistered_units", unregistered_units),
    )


def publish_alerts_from_uploads(
    draft: Draft, tables: FleetTables, stored_alerts: DataFrame
) -> None:
    """Run ``publish_alerts`` on the uploaded workbooks and write ``unreadable_workbooks``."""
    uploads = tables["export_files"]
    alert_rows, summaries, unreadable = read_alert_workbooks(uploads)
    run_concurrently(
        draft.spark,
        lambda: publish_alerts(draft, tables, alert_rows, summaries, stored_alerts),
        lambda: draft.write_table(
            "unreadable_workbooks", build_quarantine_entries(unreadable, uploads)
        ),
    )
