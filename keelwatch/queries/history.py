"""Telemetry history queries: upserts, retention, change data capture and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch import scratch
from keelwatch.operators import history
from keelwatch.operators.derived import with_exhaust_diff
from keelwatch.plans import telemetry
from keelwatch.queries import inputs
from keelwatch.schemas import HISTORY, TELEMETRY
from keelwatch.sinks.csv_export import with_line_numbers
from keelwatch.sinks.destination import Destination
from keelwatch.sources.tables import FleetTables


def telemetry_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the unpacked logs into the retained history, keeping one row per engine and second.

    Stored rows expire if they are over 180 days older than the latest stored row. New samples are
    accepted regardless of age, and the last to arrive overwrites the whole row, including with
    nulls. The published table also contains the extra channels.
    """
    tables = FleetTables(spark, folder)
    logs = inputs.load_raw_logs(tables)
    with Destination(spark, output).publishing() as draft:
        telemetry.publish_history(draft, tables, logs, tables["engine_history"])
    return draft.table("history", HISTORY).drop("extras")


def telemetry_history_from_archives(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build ``telemetry_history`` from uploaded archives instead of unpacked logs.

    Unreadable archives are quarantined and contribute no rows.
    """
    tables = FleetTables(spark, folder)
    with Destination(spark, output).publishing() as draft:
        telemetry.publish_history_from_uploads(draft, tables, tables["engine_history"])
    return draft.table("history", HISTORY).drop("extras")


def replay_exports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the history as if each export were merged in its own run, with retention each time.

    The cutoff advances as newer samples arrive, so this retains fewer rows than merging all exports
    at once. ``export_id`` is null for previously stored rows.
    """
    tables = FleetTables(spark, folder)
    last_export_id = tables["log_rows"].select(F.max("export_id")).scalar()
    with Destination(spark, output).publishing() as draft:
        samples = scratch.stage(inputs.load_clean_samples(tables), "samples")
        replayed_df = history.replay_backlog(
            tables["engine_history"], samples, last_export_id
        )
        written_df = draft.write_table(
            "history", replayed_df.select(*HISTORY.names, "export_id")
        )
    return written_df.select(*TELEMETRY.names, "export_id")


def history_change_feed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish a change feed of the rows inserted, updated and expired by merging the logs.

    Updates list the changed channels and count those set to null. Samples redelivered unchanged are
    omitted. The published table also contains the values, and ``history.apply_changes`` applies it
    to a replica.
    """
    tables = FleetTables(spark, folder)
    with Destination(spark, output).publishing() as draft:
        changes = history.history_changes(
            tables["engine_history"], inputs.load_clean_samples(tables)
        )
        written_df = draft.write_table("history_changes", changes)
    return written_df.select("asset", "ts", "change", "changed_channels", "n_blanked")


def history_retention(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    days: int = history.RETENTION_DAYS,
) -> DataFrame:
    """Publish the last ``days`` days of stored history and return retention counts per engine.

    The cutoff is relative to the fleet's latest sample, not the current date, so an engine that
    stopped reporting can lose all its rows. Rows with a null timestamp are also dropped.
    """
    stored_history = FleetTables(spark, folder)["engine_history"]
    with Destination(spark, output).publishing() as draft:
        draft.write_table("history", history.retain_recent(stored_history, days))
    return history.count_retention_outcomes(stored_history, days)


def history_csv_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the stored history as sorted CSV and read it back with line numbers.

    Rows are sorted ascending by asset and timestamp, with null timestamps first. Line numbers are
    continuous across files.
    """
    stored_history = FleetTables(spark, folder)["engine_history"]
    with Destination(spark, output).publishing() as draft:
        telemetry.export_history(draft, with_exhaust_diff(stored_history))
    return with_line_numbers(draft.export("history"))
