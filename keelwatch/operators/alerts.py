"""Build the alert history from exported alert sheets and report on excluded data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.clock import whole_second
from keelwatch.functions.parsing import serial_from_unit_name
from keelwatch.operators.registry import (
    Blocklist,
    count_unregistered,
    filter_registered,
    unless_listed,
)
from keelwatch.operators.relational import join_lookup
from keelwatch.schemas import ALERT_STRING_COLUMNS

# Label of the summary's grand total row.
TOTALS_ROW = "Totals"
# Severity levels, highest first.
SEVERITIES = ("High", "Medium", "Low")

_SHEET_KEY = ["export_id", "unit_name"]


def is_severe() -> Column:
    """Return whether an alert has the highest severity."""
    return F.col("severity") == SEVERITIES[0]


def get_reported_totals(summaries: DataFrame) -> DataFrame:
    """Return the per-unit summary rows, with their severity counts summed as ``claimed``."""
    total = (
        F.zeroifnull("high_count")
        + F.zeroifnull("medium_count")
        + F.zeroifnull("low_count")
    )
    return summaries.filter(F.col("unit_name") != TOTALS_ROW).withColumn(
        "claimed", total
    )


def select_sheets_with_alerts(
    summaries: DataFrame, workbook_col: str = "export_id"
) -> DataFrame:
    """Select the units whose workbook summary reports any alerts. Only their sheets are used."""
    units_with_alerts = get_reported_totals(summaries).filter(F.col("claimed") > 0)
    return units_with_alerts.select(workbook_col, "unit_name").distinct()


def filter_to_selected_sheets(
    alert_rows: DataFrame, summaries: DataFrame, workbook_col: str = "export_id"
) -> DataFrame:
    """Keep only rows from sheets for which the workbook summary reports alerts."""
    selected = select_sheets_with_alerts(summaries, workbook_col)
    return join_lookup(
        alert_rows, selected, selected.columns, "left_semi", salt_by="sample_time"
    )


def conform_alerts(alert_rows: DataFrame) -> DataFrame:
    """Conform sheet rows to the seven-column alert history schema."""
    return alert_rows.select(
        serial_from_unit_name(F.col("unit_name")).alias("asset"),
        whole_second(F.col("sample_time")).alias("ts"),
        *ALERT_STRING_COLUMNS,
    )


def suppress_alerts(alerts: DataFrame, blocklist: Blocklist) -> DataFrame:
    """Null out blocklisted values and drop alerts left without a code."""
    flagged = blocklist.look_up(alerts, F.array(*ALERT_STRING_COLUMNS))
    cleaned = flagged.withColumns(
        {name: unless_listed(F.col(name)) for name in ALERT_STRING_COLUMNS}
    )
    return cleaned.filter(F.col("code").isNotNull()).select(*alerts.columns)


def clean_alerts(
    alert_rows: DataFrame, registry: DataFrame, invalid_values: DataFrame
) -> DataFrame:
    """Conform alerts, filter to registered assets and apply the blocklist, keeping duplicates."""
    registered = filter_registered(conform_alerts(alert_rows), registry)
    return suppress_alerts(registered, Blocklist.named(invalid_values, "alert"))


def merge_alerts(stored_alerts: DataFrame, new_alerts: DataFrame) -> DataFrame:
    """Union stored and new alerts and deduplicate on all seven columns. Alerts never expire."""
    return stored_alerts.unionByName(new_alerts).distinct()


def _count_sheet_rows(alert_rows: DataFrame) -> DataFrame:
    return alert_rows.groupBy(*_SHEET_KEY).agg(F.count("*").alias("n_rows"))


def find_unregistered_units(
    alert_rows: DataFrame, summaries: DataFrame, registry: DataFrame
) -> DataFrame:
    """Count exports and rows for unregistered serials, whose selected sheets are skipped."""
    sheets = select_sheets_with_alerts(summaries).join(
        _count_sheet_rows(alert_rows), _SHEET_KEY, "left"
    )
    sheet_counts = sheets.withColumns(
        {
            "asset": serial_from_unit_name(F.col("unit_name")),
            "n_rows": F.zeroifnull("n_rows"),
        }
    )
    return count_unregistered(sheet_counts, registry, "alerts")


def reconcile_summaries(alert_rows: DataFrame, summaries: DataFrame) -> DataFrame:
    """Compare reported alert totals with actual sheet row counts per workbook and unit."""
    reported_totals = (
        get_reported_totals(summaries)
        .groupBy(*_SHEET_KEY)
        .agg(F.max("claimed").alias("claimed"))
    )
    sheet_counts = _count_sheet_rows(
        alert_rows.filter(F.col("unit_name") != TOTALS_ROW)
    )
    reported = F.col("claimed")
    actual = F.zeroifnull("n_rows")
    status = (
        F.when(reported.isNull(), "unlisted")
        .when(reported == actual, "match")
        .when(actual == 0, "no_sheet")
        .otherwise("mismatch")
    )
    return reported_totals.join(sheet_counts, _SHEET_KEY, "full").select(
        *_SHEET_KEY,
        reported,
        actual.alias("found"),
        (F.zeroifnull(reported) > 0).alias("selected"),
        status.alias("verdict"),
    )


def count_blocklist_hits(
    alert_rows: DataFrame, stored_alerts: DataFrame, invalid_values: DataFrame
) -> DataFrame:
    """Count the new rows each blocklist entry drops or nulls out, and the stored rows it matches."""
    blocklist = Blocklist.named(invalid_values, "alert")

    def find_hits(df: DataFrame, matched_values: Column, effect: Column) -> DataFrame:
        return blocklist.look_up(df, F.array(*ALERT_STRING_COLUMNS)).select(
            F.explode(F.array_distinct(matched_values)).alias("bad_text"),
            effect.alias("effect"),
        )

    is_dropped = F.array_contains("listed", F.col("code"))
    new_hits = find_hits(
        alert_rows.dropna(subset="code"),
        F.when(is_dropped, F.array("code")).otherwise(F.col("listed")),
        F.when(is_dropped, "dropped").otherwise("blanked"),
    )
    entries = (
        invalid_values.filter(F.col("list_name") == "alert").select("bad_text").dropna()
    )
    return (
        new_hits.union(find_hits(stored_alerts, F.col("listed"), F.lit("stored")))
        .unionByName(entries, allowMissingColumns=True)
        .groupBy("bad_text")
        .agg(
            *(
                F.count_if(F.col("effect") == effect).alias(f"n_{effect}")
                for effect in ("dropped", "blanked", "stored")
            )
        )
    )
