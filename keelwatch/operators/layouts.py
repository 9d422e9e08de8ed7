"""Map the columns of each log file to engines and channels.

A column's engine and channel depend only on the file's name and header line, so the mapping is
resolved once per file into a layouts table, which is applied to the lines in a single join.
A *log* is one engine's part of a file.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch import scratch
from keelwatch.functions.parsing import serial_from_file_name
from keelwatch.operators.relational import fits_broadcast, join_lookup

# ``upload`` identifies the uploaded file containing a log, and orders uploads within an export.
FILE_KEY = ("export_id", "upload", "file_seq")
LOG_KEY = (*FILE_KEY, "asset")

# The only column shared by all engines in a multi-engine file.
SHARED_HEADER = "Sample Time"


class RawLogs(NamedTuple):
    """Log files (key, file_name, headers, n_lines) and their lines (key, row_seq, cells)."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_rows(cls, log_rows: DataFrame) -> "RawLogs":
        """Normalize unpacked rows, which repeat the file name and headers, into files and lines."""
        rows = log_rows.withColumn("upload", F.lit(""))
        files = rows.groupBy(*FILE_KEY, "file_name", "headers").agg(
            F.count("*").alias("n_lines")
        )
        return cls(files, rows.select(*FILE_KEY, "row_seq", "cells"))

    def to_rows(self) -> DataFrame:
        """Join each line to its file's name and headers, matching the ``log_rows`` schema.

        If an export has several uploads, ``file_seq`` is renumbered to continue across them.
        """
        # Offset ``file_seq`` by the cumulative sum of each earlier upload's maximum.
        max_file_seq = F.max("file_seq").over(Window.partitionBy("export_id", "upload"))
        export_window = Window.partitionBy("export_id").orderBy("upload", "file_seq")
        offset = F.sum("carry").over(
            export_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        files = self.files.withColumn(
            "carry", F.when(F.col("file_seq") == max_file_seq, max_file_seq)
        )
        files = files.withColumn(
            "place", (F.col("file_seq") + F.zeroifnull(offset)).cast("int")
        )
        can_broadcast = fits_broadcast(self.files)
        return join_lookup(
            self.lines, files, FILE_KEY, salt_by="row_seq", fits=can_broadcast
        ).selectExpr(
            "export_id", "place AS file_seq", "file_name", "row_seq", "headers", "cells"
        )


def _filter_rules(rules: DataFrame, kind: str, *required_columns: str) -> DataFrame:
    return rules.filter(F.col("kind") == kind).dropna(
        subset=["asset", "target_name", *required_columns]
    )


def can_broadcast_lookups(registry: DataFrame, rules: DataFrame) -> bool:
    """Return whether the lookups built from the registry and the rules can be broadcast."""
    return fits_broadcast(
        rules.unionByName(registry.select("asset"), allowMissingColumns=True)
    )


def split_logs(
    files: DataFrame, rules: DataFrame, fits: bool | None = None
) -> DataFrame:
    """Return one row per log, with ``is_child`` and its ``columns`` as (header, position).

    A column is assigned to the target of the first split rule whose text its header contains,
    falling back to the serial in the file name. A file without a serial yields one log with a
    null asset.
    """
    split_rules = (
        _filter_rules(rules, "split", "match_text")
        .groupBy(F.col("asset").alias("serial"), "match_text", "target_name")
        .agg(F.min("rule_id").alias("rule_id"))
        .groupBy("serial")
        .agg(
            F.collect_list(F.struct("rule_id", "match_text", "target_name")).alias(
                "splits"
            )
        )
    )

    def assign_owner(header: Column, position: Column) -> Column:
        matching_rules = F.filter(
            "splits", lambda rule: header.contains(rule.match_text)
        )
        owner = F.coalesce(F.array_min(matching_rules).target_name, "serial")
        return F.struct(
            header.alias("header"), position.alias("position"), owner.alias("owner")
        )

    def belongs_to_log(column: Column) -> Column:
        return (column.owner == F.col("asset")) | (column.header == SHARED_HEADER)

    engines = F.array_union(
        F.array("serial"), F.coalesce("splits.target_name", F.array())
    )
    files = files.withColumn("serial", serial_from_file_name(F.col("file_name")))
    return (
        join_lookup(
            files, split_rules, ["serial"], "left", salt_by="export_id", fits=fits
        )
        .withColumn("columns", F.transform("headers", assign_owner))
        .withColumn("asset", F.explode(engines))
        .select(
            *LOG_KEY,
            (F.col("asset") != F.col("serial")).alias("is_child"),
            "file_name",
            "n_lines",
            F.filter("columns", belongs_to_log).alias("columns"),
        )
    )


def split_lines(logs: RawLogs, rules: DataFrame) -> DataFrame:
    """Split each line into one row per engine, with only that engine's headers and cells."""
    engine_logs = split_logs(logs.files, rules).filter(F.col("asset").isNotNull())
    engine_logs = engine_logs.select(
        *LOG_KEY, "is_child", "columns.header", "columns.position"
    )
    lines = join_lookup(
        logs.lines, scratch.stage(engine_logs, "logs"), FILE_KEY, salt_by="row_seq"
    )
    return lines.select(
        "export_id",
        "file_seq",
        "row_seq",
        "asset",
        "is_child",
        F.col("header").alias("headers"),
        F.transform("position", lambda position: F.get("cells", position)).alias(
            "cells"
        ),
    )


def _get_allowed_profiles(registry: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each registered asset with the profiles whose extra channels are enabled for it."""
    registered_assets = registry.select("asset", F.lit(True).alias("is_registered"))
    profiles = _filter_rules(rules, "profile").select("asset", "target_name")
    return (
        registered_assets.unionByName(profiles, allowMissingColumns=True)
        .groupBy("asset")
        .agg(
            F.max("is_registered").alias("is_registered"),
            F.collect_set("target_name").alias("profiles"),
        )
        .filter("is_registered")
    )


def _get_latest_rename_rules(rules: DataFrame) -> DataFrame:
    """Return the latest rename rule for each asset and header."""
    return (
        _filter_rules(rules, "rename", "match_text")
        .groupBy("asset", F.col("match_text").alias("header"))
        .agg(
            F.max_by("target_name", "rule_id").alias("target"),
            F.max("rule_id").alias("rule_id"),
        )
    )


def _build_channel_lookup(aliases: DataFrame) -> DataFrame:
    """Build a lookup that resolves a header alias or a rename target to its channel."""
    names_by_match_type = F.create_map(
        F.lit("alias"), "header", F.lit("rename"), "channel"
    )
    return aliases.select(
        F.explode(names_by_match_type).alias("matched_by", "name"),
        "channel",
        "priority",
        "profile",
    )


def resolve_log_layouts(
    logs: DataFrame,
    registry: DataFrame,
    rules: DataFrame,
    aliases: DataFrame,
    fits: bool,
) -> DataFrame:
    """Resolve ``is_registered``, ``headers`` and ``mapping`` for each split log.

    The mapping has one (channel, header, position, matched_by) entry per matched channel. It uses
    the column renamed to that channel by the asset's latest rule, falling back to the top-priority
    alias. A renamed header is never used as an alias. Unregistered assets get an empty mapping.
    """
    left_join_lookup = partial(join_lookup, how="left", salt_by="export_id", fits=fits)
    logs = left_join_lookup(logs, _get_allowed_profiles(registry, rules), ["asset"])
    columns = (
        left_join_lookup(
            logs.select("*", F.inline_outer("columns")),
            _get_latest_rename_rules(rules),
            ["asset", "header"],
        )
        .withColumns(
            {
                "is_registered": F.col("is_registered").isNotNull(),
                "matched_by": F.when(F.col("target").isNull(), "alias").otherwise(
                    "rename"
                ),
                "name": F.coalesce("target", "header"),
            }
        )
        .join(_build_channel_lookup(aliases), ["matched_by", "name"], "left")
    )
    is_profile_allowed = F.col("profile").isNull() | F.array_contains(
        "profiles", F.col("profile")
    )
    rank = F.struct(F.col("rule_id").isNull(), -F.col("rule_id"), "priority").alias(
        "rank"
    )
    candidate = F.when(
        F.col("is_registered") & F.col("channel").isNotNull() & is_profile_allowed,
        F.struct("channel", rank, "header", "position", "matched_by"),
    )
    logs = columns.groupBy(
        *LOG_KEY, "is_child", "is_registered", "file_name", "n_lines"
    ).agg(
        F.collect_set("header").alias("headers"),
        F.sort_array(F.collect_list(candidate)).alias("mapping"),
    )

    def is_first_for_channel(entry: Column, index: Column) -> Column:
        return ~entry.channel.eqNullSafe(F.get("mapping", index - 1).channel)

    best_matches = F.filter("mapping", is_first_for_channel)
    return logs.withColumn(
        "mapping", F.transform(best_matches, lambda entry: entry.dropFields("rank"))
    )


def explode_header_mappings(layouts: DataFrame) -> DataFrame:
    """Return one row per log and mapped channel."""
    entries = layouts.select("export_id", "file_seq", "asset", F.inline("mapping"))
    return entries.drop("position")
