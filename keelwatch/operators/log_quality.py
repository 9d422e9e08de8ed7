"""Data quality reports on missing or dropped log data, for registry and header rule maintainers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.parsing import plain_number
from keelwatch.operators.layouts import FILE_KEY, LOG_KEY
from keelwatch.operators.registry import Blocklist, count_unregistered
from keelwatch.operators.relational import (
    distinct_values_subquery,
    first_per_key,
    join_lookup,
)
from keelwatch.operators.timeline import with_previous


def find_missing_essential_channels(
    layouts: DataFrame, aliases: DataFrame
) -> DataFrame:
    """For each asset, find the essential channels that are unmapped in at least one log."""
    essential_channels = distinct_values_subquery(
        aliases.filter("essential").select("channel")
    )
    is_missing = ~F.array_contains("mapped", F.col("channel"))
    return (
        layouts.filter("is_registered")
        .withColumn("essential", essential_channels)
        .select(
            "asset",
            "export_id",
            F.col("mapping.channel").alias("mapped"),
            F.explode("essential").alias("channel"),
        )
        .groupBy("asset", "channel")
        .agg(
            F.count_if(is_missing).alias("n_logs_missing"),
            F.count("*").alias("n_logs"),
            F.max(F.when(is_missing, F.col("export_id"))).alias("last_export_id"),
        )
        .filter(F.col("n_logs_missing") > 0)
    )


def unregistered_logs(logs: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the unregistered serials whose logs are skipped, with export and line counts."""
    asset_logs = logs.dropna(subset="asset").withColumnRenamed("n_lines", "n_rows")
    return count_unregistered(asset_logs, registry, "logs")


def explode_mapped_cells(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return one row per line and non-timestamp channel, with its ``cell`` as a string."""
    channels = F.filter("mapping", lambda entry: entry.channel != "ts")
    channel_positions = layouts.select(
        *LOG_KEY, F.map_from_arrays(channels.channel, channels.position).alias("place")
    )
    return (
        join_lookup(lines, channel_positions, FILE_KEY, salt_by="row_seq")
        .select("*", F.explode("place").alias("channel", "position"))
        .withColumn("cell", F.get("cells", F.col("position")))
        .select("export_id", "file_seq", "row_seq", "asset", "channel", "cell")
    )


def count_cells_by_class(cells: DataFrame, blocklist: Blocklist) -> DataFrame:
    """Count the empty, invalid, numeric and unparseable cells in each mapped column of each log."""
    cell, number = F.col("cell"), F.col("number")
    cell_class = (
        F.when(cell.isNull() | (cell == ""), "empty")
        .when(F.size("listed_text") + F.size("listed") > 0, "invalid")
        .when(number.isNotNull(), "readings")
        .otherwise("junk")
    )
    cells = blocklist.look_up(cells, F.array(cell)).withColumnRenamed(
        "listed", "listed_text"
    )
    return (
        blocklist.numbers()
        .look_up(cells.withColumn("number", plain_number(cell)), F.array(number))
        .withColumn("kind", cell_class)
        .groupBy("export_id", "file_seq", "asset", "channel")
        .agg(
            *(
                F.count_if(F.col("kind") == name).alias(f"n_{name}")
                for name in ("empty", "invalid", "readings", "junk")
            ),
            F.bool_and((F.col("kind") == "empty") | number.isNotNull()).alias(
                "all_numeric"
            ),
        )
    )


def count_line_outcomes(parsed_lines: DataFrame) -> DataFrame:
    """Count the parsed lines per export that were kept, replaced, or rejected for each reason.

    Every valid line is first counted as replaced, then one per asset and second is reclassified as
    kept. This avoids ranking duplicates, which can number in the millions if a clock is stuck.
    """
    initial_counts = parsed_lines.selectExpr(
        "export_id", "coalesce(reason, 'replaced') AS outcome", "1 AS n_rows"
    )
    adjustments = (
        parsed_lines.filter(F.col("reason").isNull())
        .groupBy("asset", "ts")
        .agg(F.max("export_id").alias("export_id"))
        .selectExpr("export_id", "stack(2, 'kept', 1, 'replaced', -1)")
    )
    return (
        initial_counts.union(adjustments)
        .groupBy("export_id", "outcome")
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter(F.col("n_rows") > 0)
    )


def find_unmapped_headers(layouts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Find headers not mapped to any channel, each with its nearest alias by edit distance."""
    distances = F.transform(
        "accepted",
        lambda candidate: F.struct(
            F.levenshtein("header", candidate).alias("edit_distance"),
            candidate.alias("nearest_header"),
        ),
    )
    return (
        layouts.filter("is_registered")
        .select(
            "asset",
            F.explode(F.array_except("headers", "mapping.header")).alias("header"),
        )
        .groupBy("header")
        .agg(F.count("*").alias("n_logs"), F.count_distinct("asset").alias("n_assets"))
        .withColumn("accepted", distinct_values_subquery(aliases.select("header")))
        .withColumn("hint", F.array_min(distances))
        .select(
            "header", "n_logs", "n_assets", "hint.nearest_header", "hint.edit_distance"
        )
    )


def detect_layout_changes(layouts: DataFrame) -> DataFrame:
    """Detect channels added, removed or renamed between an asset's consecutive exports."""
    registered_layouts = layouts.filter("is_registered").select(
        *LOG_KEY,
        "is_child",
        F.map_from_arrays("mapping.channel", "mapping.header").alias("layout"),
    )
    export_layouts = first_per_key(
        registered_layouts,
        ["asset", "export_id"],
        F.desc("is_child"),
        F.desc("upload"),
        F.desc("file_seq"),
    ).select("asset", "export_id", "layout")
    old = F.col("prev_layout")[F.col("channel")]
    new = F.col("layout")[F.col("channel")]
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "renamed")
    )
    return (
        with_previous(
            export_layouts, ["asset"], "export_id", F.floor(F.col("export_id") / 4096)
        )
        .withColumn(
            "channel",
            F.explode(F.array_union(F.map_keys("prev_layout"), F.map_keys("layout"))),
        )
        .select(
            "asset",
            "export_id",
            "channel",
            "prev_export_id",
            change_type.alias("change"),
            old.alias("old_header"),
            new.alias("new_header"),
        )
        .dropna(subset="change")
    )
