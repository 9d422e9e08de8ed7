"""Queries for building and analysing the alert history."""

from pyspark.sql import DataFrame, SparkSession

from keelwatch.operators import alert_context, alert_patterns, alerts
from keelwatch.plans.alerts import publish_alerts, publish_alerts_from_uploads
from keelwatch.schemas import ALERTS
from keelwatch.sinks import exports
from keelwatch.sinks.destination import Destination
from keelwatch.sources.tables import FleetTables


def alert_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge stored alerts and unpacked alert sheets into a deduplicated history.

    New alerts must come from a selected sheet and a registered engine and pass the blocklist;
    stored alerts are not revalidated. Deduplication uses all seven columns, at second precision.
    """
    tables = FleetTables(spark, folder)
    summaries = tables["alert_summaries"]
    selected_rows = alerts.filter_to_selected_sheets(tables["alert_rows"], summaries)
    with Destination(spark, output).publishing() as draft:
        publish_alerts(draft, tables, selected_rows, summaries, tables["stored_alerts"])
    return draft.table("alerts", ALERTS)


def alert_history_from_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build ``alert_history`` from uploaded workbooks instead of unpacked sheets."""
    tables = FleetTables(spark, folder)
    with Destination(spark, output).publishing() as draft:
        publish_alerts_from_uploads(draft, tables, tables["stored_alerts"])
    return draft.table("alerts", ALERTS)


def alert_csv_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish stored alerts as sorted CSV and read them back, preserving all string values."""
    stored_alerts = FleetTables(spark, folder)["stored_alerts"]
    with Destination(spark, output).publishing() as draft:
        exports.ALERTS.write(draft, stored_alerts)
    return draft.export("alerts")


def alert_summary_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each workbook's summary with its unit sheets and flag sheets the alert job skips.

    ``verdict`` is ``match``, ``mismatch``, ``no_sheet`` (a summary entry without rows) or
    ``unlisted`` (rows without a summary entry).
    """
    tables = FleetTables(spark, folder)
    return alerts.reconcile_summaries(tables["alert_rows"], tables["alert_summaries"])


def blocklist_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Count dropped rows, blanked values and matching stored alerts for each blocklist entry.

    An entry drops exported rows with a matching code and blanks matches in the other text columns
    of the remaining rows. Entries with no matches are included.
    """
    tables = FleetTables(spark, folder)
    return alerts.count_blocklist_hits(
        tables["alert_rows"], tables["stored_alerts"], tables["invalid_values"]
    )


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize alerts by engine and code, so a flapping alert counts as one episode.

    An episode ends after a gap of more than 30 minutes.
    """
    return alert_patterns.sessionize_alerts(FleetTables(spark, folder)["stored_alerts"])


def alerts_with_readings(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each alert to its engine's most recent sample.

    All readings come from a single sample at most one hour old. Unmatched alerts are kept with null
    readings.
    """
    tables = FleetTables(spark, folder)
    return alert_context.with_last_sample(
        tables["stored_alerts"], tables["engine_history"]
    )


def readings_before_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize engine operating conditions in the six hours before each severe alert.

    The window excludes the second of the alert. Alerts without samples are kept with a count of 0.
    """
    tables = FleetTables(spark, folder)
    return alert_context.summarize_conditions_before(
        alert_context.select_severe_events(tables["stored_alerts"]),
        alert_context.select_condition_samples(tables["engine_history"]),
    )


def alert_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly alerts per 100 run hours, to compare engines regardless of utilization.

    Monthly run hours are the hour counter's max minus its min. The rate is null without run hours.
    """
    tables = FleetTables(spark, folder)
    return alert_context.alerts_per_run_hour(
        tables["stored_alerts"], tables["engine_history"]
    )


def top_alert_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent alert codes per engine model and month.

    Ties are broken by ascending code. Unregistered engines are grouped under a null model.
    """
    tables = FleetTables(spark, folder)
    return alert_patterns.rank_top_codes(
        tables["stored_alerts"], tables["asset_registry"]
    )


def alert_followers(spark: SparkSession, folder: str) -> DataFrame:
    """Find alert codes that tend to follow another code on the same engine within ten minutes.

    Each occurrence counts once per distinct following code, with the delay measured to that code's
    next occurrence. Alerts in the same second are excluded. ``share`` is relative to all
    occurrences of the leading code.
    """
    return alert_patterns.find_following_codes(
        FleetTables(spark, folder)["stored_alerts"]
    )


def approx_engines_per_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and cumulative distinct engines per code, to detect spreading faults.

    Engine counts have a relative error of about 1%. Alert counts are exact.
    """
    return alert_patterns.estimate_assets_per_code(
        FleetTables(spark, folder)["stored_alerts"]
    )


def alert_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Mine association rules for alert codes that co-occur on the same engine and day.

    Rules have one or two antecedent codes and a minimum confidence of 0.5. The itemset must occur
    on at least three engine-days and on at least 0.2% of all engine-days with alerts.
    """
    return alert_patterns.mine_association_rules(
        FleetTables(spark, folder)["stored_alerts"]
    )
