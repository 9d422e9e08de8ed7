"""Queries for parsing and cleaning unpacked engine logs and reporting on their data quality."""

from pyspark.sql import DataFrame, SparkSession

from keelwatch import scratch
from keelwatch.channels import STANDARD_CHANNELS
from keelwatch.operators import layouts, log_quality, samples, sensors
from keelwatch.operators.alerts import find_unregistered_units
from keelwatch.operators.registry import Blocklist
from keelwatch.queries import inputs
from keelwatch.sinks.destination import Destination
from keelwatch.sources.tables import FleetTables


def split_multi_engine_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Split each log line into one row per engine in its file, with that engine's columns.

    Only the timestamp is shared between engines. Files without a serial in their name produce no
    rows. Engines are not checked against the registry at this stage.
    """
    tables = FleetTables(spark, folder)
    return layouts.split_lines(inputs.load_raw_logs(tables), tables["asset_rules"])


def resolve_log_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each log's header-to-channel mappings and whether they came from a rename or an alias.

    Only logs of registered engines are included. Extra channels require the engine to have the
    matching profile.
    """
    return layouts.explode_header_mappings(
        inputs.load_layouts(FleetTables(spark, folder))
    )


def parse_log_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's raw timestamp string, matched format number and parsed timestamp.

    Formats may be mixed within a log. Dates are parsed month before day, and two-digit years as
    20xx. The format number and parsed timestamp are null unless the value is a valid date and time.
    """
    tables = FleetTables(spark, folder)
    return samples.parse_line_timestamps(tables["log_rows"], tables["header_aliases"])


def clean_log_samples(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Normalize log lines to a typed schema, remove invalid values and quarantine rejected lines.

    A valid line has a registered engine, a timestamp and at least one reading. Duplicates are kept.
    ``is_child`` marks engines that were split out of another engine's file.
    """
    parsed_lines = scratch.stage(
        inputs.load_parsed_lines(FleetTables(spark, folder)), "parsed-lines"
    )
    with Destination(spark, output).publishing() as draft:
        draft.write_table("rejected_lines", samples.rejected_lines(parsed_lines))
    key_columns = ["export_id", "file_seq", "row_seq", "asset"]
    return samples.get_clean_samples(parsed_lines).select(
        *key_columns, "is_child", "ts", *STANDARD_CHANNELS, "cyl_spread"
    )


def log_row_accounting(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count kept, replaced and rejected lines per export, and quarantine the rejected lines.

    Each line counts once per engine. It is ``replaced`` if a later line has the same engine and
    second. Rejection reasons are ``no_serial``, ``unregistered``, ``empty`` and ``bad_time``.
    """
    lines = inputs.load_parsed_lines(FleetTables(spark, folder))
    parsed_lines = scratch.stage(
        lines.drop(*STANDARD_CHANNELS, "extras", "cyl_spread"), "parsed-lines"
    )
    with Destination(spark, output).publishing() as draft:
        draft.write_table("rejected_lines", samples.rejected_lines(parsed_lines))
    return log_quality.count_line_outcomes(parsed_lines)


def extra_channel_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot cylinder and electrical readings to long format for engines configured for them.

    Only the last sample per engine and second is used; readings from replaced samples are dropped.
    """
    tables = FleetTables(spark, folder)
    return samples.unpivot_extra_readings(
        inputs.load_samples_with_extras(tables), tables["header_aliases"]
    )


def cylinder_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cylinder's monthly temperature deviation from the rest of its engine.

    Each port is compared with the median of its sample, which requires at least two ports. All
    ports tied for hottest or coldest are counted.
    """
    tables = FleetTables(spark, folder)
    return sensors.compute_port_deviations(
        inputs.load_samples_with_extras(tables), tables["header_aliases"]
    )


def generator_phase_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily three-phase current and voltage imbalance per generator.

    A sample's imbalance is the maximum absolute deviation from the three-phase mean, as a
    percentage of that mean. Samples with a missing phase or a non-positive mean are skipped.
    """
    tables = FleetTables(spark, folder)
    return sensors.compute_daily_phase_imbalance(
        inputs.load_samples_with_extras(tables), tables["header_aliases"]
    )


def missing_essential_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Find essential channels missing from each engine's logs, so its rules can be fixed.

    A channel is missing if no header maps to it. Columns that are present but empty are not
    reported.
    """
    tables = FleetTables(spark, folder)
    return log_quality.find_missing_essential_channels(
        inputs.load_layouts(tables), tables["header_aliases"]
    )


def non_numeric_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Count empty, blocklisted, valid and unparseable cells for each mapped log column.

    The four counts sum to the log's line count. ``all_numeric`` ignores empty cells and treats
    blocklisted numbers as numeric.
    """
    tables = FleetTables(spark, folder)
    blocklist = Blocklist.named(tables["invalid_values"], "reading")
    return log_quality.count_cells_by_class(inputs.load_mapped_cells(tables), blocklist)


def unregistered_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Find serials whose logs or alerts are skipped because they are not in the registry.

    ``origin`` is ``logs`` or ``alerts``. Serials must match exactly, including case and whitespace.
    """
    tables = FleetTables(spark, folder)
    registry = tables["asset_registry"]
    engine_logs = layouts.split_logs(
        inputs.load_raw_logs(tables).files, tables["asset_rules"]
    )
    return log_quality.unregistered_logs(engine_logs, registry).unionByName(
        find_unregistered_units(
            tables["alert_rows"], tables["alert_summaries"], registry
        )
    )


def unmapped_headers(spark: SparkSession, folder: str) -> DataFrame:
    """List log columns dropped as unmapped, suggesting the closest accepted header for each.

    An ``edit_distance`` of 0 means the header is accepted, but another header took precedence or
    the engine lacks the required profile.
    """
    tables = FleetTables(spark, folder)
    return log_quality.find_unmapped_headers(
        inputs.load_layouts(tables), tables["header_aliases"]
    )


def channel_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema drift between an engine's exports: added, removed or remapped channels.

    Compares the engine's last log in each export. Its first export has no baseline to compare with.
    """
    return log_quality.detect_layout_changes(
        inputs.load_layouts(FleetTables(spark, folder))
    )
