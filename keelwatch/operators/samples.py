"""Parse log lines into typed samples using one join with the layouts and one projection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.channels import STANDARD_CHANNELS
from keelwatch.functions.parsing import (
    finite,
    parse_time,
    parse_strict_number,
    time_format_no,
)
from keelwatch.operators.derived import DerivedChannel, with_cylinder_spread
from keelwatch.operators.layouts import FILE_KEY, LOG_KEY
from keelwatch.operators.registry import Blocklist, unless_listed
from keelwatch.operators.relational import (
    distinct_values_subquery,
    first_per_key,
    join_lookup,
    ensure_min_partitions,
    with_columns_no_pushdown,
)

# Sample arrival order. Engines split out of a file sort after all files in the same export.
ARRIVAL_ORDER_COLUMNS = ("export_id", "is_child", "upload", "file_seq", "row_seq")


def _get_cell_positions(layouts: DataFrame) -> DataFrame:
    """Project the layouts to the cell positions of the timestamp, standard and extra channels."""
    positions = F.col("place")
    return layouts.withColumn(
        "place", F.map_from_arrays("mapping.channel", "mapping.position")
    ).select(
        *LOG_KEY,
        "is_child",
        "is_registered",
        "file_name",
        positions["ts"].alias("time_at"),
        F.transform(F.lit(list(STANDARD_CHANNELS)), lambda name: positions[name]).alias(
            "standard_at"
        ),
        F.map_filter(
            positions, lambda name, _: ~name.isin("ts", *STANDARD_CHANNELS)
        ).alias("extra_at"),
    )


def parse_lines(
    lines: DataFrame,
    layouts: DataFrame,
    blocklist: Blocklist,
    derived: Sequence[DerivedChannel] = (),
) -> DataFrame:
    """Parse lines into one typed row per line and engine, using their files' staged layouts.

    No lines are dropped. ``reason`` is null for valid samples and otherwise holds the rejection
    reason: ``no_serial``, ``unregistered``, ``empty`` or ``bad_time``. Only rejected rows keep
    their ``file_name`` and raw ``cells``.
    """

    def parse_numbers(positions: Column | str) -> Column:
        values = F.transform(
            positions, lambda position: parse_strict_number(F.get("cells", position))
        )
        return F.transform(values, finite)

    lines = ensure_min_partitions(lines, *FILE_KEY, "row_seq")
    typed = with_columns_no_pushdown(
        join_lookup(lines, _get_cell_positions(layouts), FILE_KEY, salt_by="row_seq"),
        {
            "ts": parse_time(F.get("cells", F.col("time_at"))),
            "standard": parse_numbers("standard_at"),
            "extra": parse_numbers(F.map_values("extra_at")),
        },
    )
    extras = F.map_from_arrays(F.map_keys("extra_at"), "extra")
    parsed = with_columns_no_pushdown(
        blocklist.numbers().look_up(typed, F.concat("standard", "extra")),
        {
            "readings": F.transform("standard", unless_listed),
            "extras": F.map_filter(
                extras, lambda _, value: unless_listed(value).isNotNull()
            ),
        },
    )
    reason = (
        F.when(F.col("asset").isNull(), "no_serial")
        .when(~F.col("is_registered"), "unregistered")
        .when(F.array_max("readings").isNull() & (F.size("extras") == 0), "empty")
        .when(F.col("ts").isNull(), "bad_time")
    )
    samples = parsed.withColumn("reason", reason).select(
        *ARRIVAL_ORDER_COLUMNS,
        "asset",
        "ts",
        *(
            F.expr(f"readings[{i}] AS {channel}")
            for i, channel in enumerate(STANDARD_CHANNELS)
        ),
        "extras",
        "reason",
        *(
            F.when(F.col("reason").isNotNull(), F.col(c)).alias(c)
            for c in ("file_name", "cells")
        ),
    )
    samples = with_cylinder_spread(samples)
    for channel in derived:
        samples = channel.apply(samples)
    return samples


def get_clean_samples(parsed: DataFrame) -> DataFrame:
    """Return parsed lines that have a registered asset, a timestamp and at least one reading."""
    return parsed.filter(F.col("reason").isNull()).drop("reason", "file_name", "cells")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return rejected lines for quarantine, with their file, line number, raw cells and reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        *FILE_KEY, "file_name", "row_seq", "asset", "cells", "reason"
    )


def latest_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate samples by asset and second, keeping the entire row that arrived last."""
    return first_per_key(
        samples, ["asset", "ts"], *(F.desc(column) for column in ARRIVAL_ORDER_COLUMNS)
    )


def get_extra_channel_profiles(aliases: DataFrame) -> DataFrame:
    """Return the distinct (channel, profile) pairs for the extra channels."""
    return aliases.select("channel", "profile").dropna().distinct()


def unpivot_extra_readings(history: DataFrame, aliases: DataFrame) -> DataFrame:
    """Unpivot the samples' extra channels to long format."""
    readings = history.select(
        "asset", "ts", F.explode("extras").alias("channel", "reading")
    )
    return readings.join(get_extra_channel_profiles(aliases), "channel").select(
        "asset", "ts", "channel", "profile", "reading"
    )


def parse_line_timestamps(log_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each line's raw timestamp text, detected format and parsed timestamp."""
    ts_aliases = aliases.filter(F.col("channel") == "ts").select(
        F.struct("priority", "header")
    )
    ts_header = F.get(
        F.array_intersect(
            distinct_values_subquery(ts_aliases.toDF("alias"))["header"], "headers"
        ),
        0,
    )
    position = F.array_position("headers", ts_header).cast("int")
    cells = log_rows.select(
        "export_id",
        "file_seq",
        "row_seq",
        F.get("cells", position - 1).alias("time_text"),
    )
    text = F.col("time_text")
    format_no = F.when(F.col("ts").isNotNull(), time_format_no(text)).alias("format_no")
    return cells.withColumn("ts", parse_time(text)).select(
        *cells.columns, format_no, "ts"
    )
