"""Pipeline steps that transform exported alert sheets into the alert history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions import parsing
from keelwatch.functions.clock import whole_second
from keelwatch.operators import alerts
from keelwatch.operators.registry import filter_registered
from keelwatch.sinks import exports
from keelwatch.sources.tables import FleetTables
from keelwatch.sources.uploads import filter_by_kind
from keelwatch.sources.workbooks import SUMMARY_COLUMNS, SUMMARY_SHEET, read_sheet


def _load_selected_rows(tables: FleetTables) -> DataFrame:
    return alerts.filter_to_selected_sheets(
        tables["alert_rows"], tables["alert_summaries"]
    )


def scan_workbook_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Read the summary sheets of all readable alert workbooks into one typed DataFrame."""
    workbooks = filter_by_kind(FleetTables(spark, folder)["export_files"], "alerts")
    return read_sheet(workbooks, SUMMARY_SHEET, SUMMARY_COLUMNS).rows.drop("sheet")


def alert_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total alert count that each summary row reports for its unit."""
    reported_totals = alerts.get_reported_totals(
        FleetTables(spark, folder)["alert_summaries"]
    )
    return reported_totals.select("export_id", "unit_name", "claimed")


def units_with_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Select the unit sheets to read: those with alerts reported in the summary."""
    return alerts.select_sheets_with_alerts(
        FleetTables(spark, folder)["alert_summaries"]
    )


def serial_from_unit_name(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the engine serial number from the name of each selected sheet."""
    serial = parsing.serial_from_unit_name(F.col("unit_name"))
    return units_with_alerts(spark, folder).withColumn("asset", serial)


def timestamp_to_second(spark: SparkSession, folder: str) -> DataFrame:
    """Return each exported alert's timestamp and the whole-second value used for deduplication."""
    rows = FleetTables(spark, folder)["alert_rows"].select(
        "export_id", "unit_name", "sample_time"
    )
    return rows.withColumn("ts", whole_second(F.col("sample_time")))


def conform_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Conform the rows of the selected sheets to the seven-column alert history schema."""
    return alerts.conform_alerts(_load_selected_rows(FleetTables(spark, folder)))


def keep_registered_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the conformed alerts to registered engines."""
    return filter_registered(
        conform_alerts(spark, folder), FleetTables(spark, folder)["asset_registry"]
    )


def suppress_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts of registered engines after applying the blocklist."""
    tables = FleetTables(spark, folder)
    return alerts.clean_alerts(
        _load_selected_rows(tables), tables["asset_registry"], tables["invalid_values"]
    )


def dedupe_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the cleaned exported alerts."""
    return suppress_alerts(spark, folder).distinct()


def order_output_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored alerts in the column and row order of the CSV output."""
    return exports.ALERTS.arranged(FleetTables(spark, folder)["stored_alerts"])
