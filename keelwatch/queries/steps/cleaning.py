"""Pipeline steps that transform raw log lines into clean samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.engine import spread
from keelwatch.functions.parsing import plain_number, serial_from_file_name
from keelwatch.operators.derived import DerivedChannel, port_temperatures
from keelwatch.operators.layouts import split_logs
from keelwatch.operators.registry import Blocklist, unless_listed
from keelwatch.queries import inputs, logs
from keelwatch.sources.tables import FleetTables

_LINE_KEY = ("export_id", "file_seq", "row_seq", "asset")


def serial_from_filename(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the engine serial number, if present, from each log file name."""
    files = inputs.load_raw_logs(FleetTables(spark, folder)).files
    serial = serial_from_file_name(F.col("file_name"))
    return files.select("export_id", "file_seq", "file_name", serial.alias("asset"))


def split_multi_engine_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the engines in each log file and the headers assigned to each engine."""
    tables = FleetTables(spark, folder)
    engine_logs = split_logs(
        inputs.load_raw_logs(tables).files, tables["asset_rules"]
    ).dropna(subset="asset")
    headers = F.col("columns.header").alias("headers")
    return engine_logs.select("export_id", "file_seq", "asset", "is_child", headers)


def tag_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each log line with the serial number of every engine it covers."""
    return logs.split_multi_engine_logs(spark, folder).select(*_LINE_KEY)


def resolve_header_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the channels in each log that are mapped by a header alias."""
    return (
        logs.resolve_log_headers(spark, folder)
        .filter("matched_by = 'alias'")
        .drop("matched_by")
    )


def apply_header_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Return the channels in each log that are mapped by an engine-specific rename rule."""
    return (
        logs.resolve_log_headers(spark, folder)
        .filter("matched_by = 'rename'")
        .drop("matched_by")
    )


def select_known_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cells mapped to a channel as raw strings, dropping unmapped columns."""
    return inputs.load_mapped_cells(FleetTables(spark, folder))


def infer_numeric_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each mapped column of each log contains only numeric values."""
    channel_types = logs.non_numeric_channels(spark, folder)
    return channel_types.select(
        "export_id", "file_seq", "asset", "channel", "all_numeric"
    )


def null_invalid_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return each mapped cell with its parsed reading, or null if blocklisted or unparseable."""
    tables = FleetTables(spark, folder)
    cells = inputs.load_mapped_cells(tables).withColumn(
        "reading", plain_number(F.col("cell"))
    )
    blocklist = Blocklist.named(tables["invalid_values"], "reading").numbers()
    checked_cells = blocklist.look_up(cells, F.array("reading"))
    return checked_cells.withColumn("reading", unless_listed(F.col("reading"))).select(
        *cells.columns
    )


def drop_empty_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines of registered engines that have at least one reading after cleaning."""
    return parse_mixed_timestamps(spark, folder).select(*_LINE_KEY)


def parse_mixed_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timestamp of each line that has readings, or null if it is unparseable."""
    lines = inputs.load_parsed_lines(FleetTables(spark, folder))
    return lines.filter("reason IS NULL OR reason = 'bad_time'").select(
        *_LINE_KEY, "ts"
    )


def keep_cylinder_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extra channel readings retained for engines with the cylinder profile."""
    return (
        logs.extra_channel_readings(spark, folder)
        .filter("profile = 'cylinder'")
        .drop("profile")
    )


def keep_generator_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extra channel readings retained for engines with the electrical profile."""
    readings = logs.extra_channel_readings(spark, folder)
    return readings.filter("profile = 'electrical'").drop("profile")


def cylinder_temp_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sample's exhaust port temperature spread and the spread written to history."""
    samples = inputs.load_clean_samples(FleetTables(spark, folder))
    return samples.select(
        *_LINE_KEY, spread(port_temperatures()).alias("port_spread"), "cyl_spread"
    )


def asset_scoped_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sample's left exhaust temperature, with a fallback for cylinder-profile engines.

    For those engines, a missing value is filled with the maximum exhaust port temperature.
    """
    tables = FleetTables(spark, folder)
    cylinder_profiles = tables["asset_rules"].filter(
        "kind = 'profile' AND target_name = 'cylinder'"
    )
    rule = DerivedChannel(
        "exh_l", F.array_max(port_temperatures()), cylinder_profiles.select("asset")
    )
    return rule.apply(inputs.load_clean_samples(tables)).select(*_LINE_KEY, "exh_l")


def distinct_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct engines with at least one clean sample in the logs."""
    return (
        inputs.load_clean_samples(FleetTables(spark, folder)).select("asset").distinct()
    )
