"""Per-channel lag over the preceding non-null readings, regardless of their age.

Channels have nulls in different rows, so a window function would have to sort one row per reading.
Instead, samples are sorted once for all channels and each channel's readings are collected into an
array, making a lag an index lookup. Short series are collected whole. Long series are split into
spans of whole days (at most 86,400 rows per day), each prefixed with the last readings of the
preceding spans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch import scratch
from keelwatch.functions.clock import day_of
from keelwatch.operators.relational import (
    fits_broadcast,
    join_lookup,
    named,
    estimate_num_partitions,
)

_ARRAY_COLUMNS = ("times", "readings")
# Readings per block. Each exploded row references one block rather than the entire series.
_BLOCK_SIZE = 128
# A span holds fewer rows than this, excluding its last day.
_SPAN_ROWS = 5_000
_DAY_KEY = ["group", "day"]
_SPAN_KEY = ["group", "span"]


def lag_sql(offset: int, array_column: str = "readings") -> str:
    """Return SQL for a lagged value of ``readings`` or ``times`` in ``with_lookback`` output."""
    return f"get({array_column}, index - {offset})"


def _assign_spans(df: DataFrame) -> DataFrame:
    """Assign a ``span`` to each day, returning only the series that need multiple spans."""
    series_window = Window.partitionBy("group")
    n_preceding_rows = F.sum("count").over(series_window.orderBy("day")) - F.col(
        "count"
    )
    day_spans = (
        df.groupBy(*_DAY_KEY)
        .count()
        .withColumn("span", F.floor(n_preceding_rows / _SPAN_ROWS))
    )
    day_spans = day_spans.withColumn("last_span", F.max("span").over(series_window))
    return day_spans.filter("last_span > 0").select(*_DAY_KEY, "span")


def _collect_series(
    df: DataFrame, keys: list[str], columns: Sequence[str], num_partitions: int
) -> DataFrame:
    """Collect ``ts`` and each of ``columns`` into time-ordered arrays per group."""
    samples = F.sort_array(F.collect_list(F.struct("ts", *columns))).alias("samples")
    collected = df.repartition(num_partitions, *keys).groupBy(*keys).agg(samples)
    return collected.select(*keys, *(f"samples.{name}" for name in ("ts", *columns)))


def _explode_channels(
    series: DataFrame, id_columns: list[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per group and non-empty channel, with its ``readings`` and ``times``."""
    channels = series.unpivot(
        [*id_columns, "ts"], list(columns), "channel", "cells"
    ).select(
        *id_columns,
        "channel",
        F.filter("ts", lambda _, index: F.get("cells", index).isNotNull()).alias(
            "times"
        ),
        F.array_compact("cells").alias("readings"),
    )
    return channels.filter(F.size("readings") > 0)


def _collect_series_by_span(
    df: DataFrame, columns: Sequence[str], max_lag: int, num_partitions: int
) -> DataFrame:
    """Apply ``_explode_channels`` per span, prepending ``n_old`` readings from earlier spans."""

    def tail(values: Column) -> Column:
        return F.slice(
            values, F.greatest(F.size(values) - max_lag + 1, F.lit(1)), max_lag
        )

    # Wrapping the span in a struct makes it non-nullable, so the join below does not add a null
    # filter to only one side, and both sides can reuse the same shuffle.
    spans = _collect_series(
        df.withColumn("span", F.struct("span")), _SPAN_KEY, columns, num_partitions
    )
    tails = _explode_channels(spans, _SPAN_KEY, columns).withColumns(
        {n: tail(F.col(n)) for n in _ARRAY_COLUMNS}
    )
    trailing_window = (
        Window.partitionBy("group", "channel").orderBy("span").rowsBetween(-max_lag, -1)
    )
    overlap = F.struct(
        *named(
            {
                n: tail(F.flatten(F.collect_list(n).over(trailing_window)))
                for n in _ARRAY_COLUMNS
            }
        )
    )
    # Co-partition with the spans so that the join does not reshuffle them.
    span_overlaps = (
        tails.withColumn("old", overlap)
        .repartition(num_partitions, *_SPAN_KEY)
        .groupBy(*_SPAN_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("channel", "old"))).alias("old")
        )
    )
    joined = spans.join(span_overlaps.hint("shuffle_hash"), _SPAN_KEY)
    channel_overlap = F.col("old")[F.col("channel")]
    extended_arrays = {
        name: F.concat(channel_overlap[name], name) for name in _ARRAY_COLUMNS
    }
    return _explode_channels(joined, ["group", "old"], columns).select(
        "group",
        "channel",
        *named(extended_arrays),
        F.size(channel_overlap["times"]).alias("n_old"),
    )


def with_lookback(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], max_lag: int
) -> DataFrame:
    """Return the keys, ``channel``, ``ts`` and ``reading`` for each non-null value in ``columns``.

    On the result, ``lag_sql`` supports offsets up to ``max_lag`` and evaluates to null before the
    start of the series.
    """
    # Wrap the keys in a struct to make the joins null-safe.
    keyed_samples = df.select(F.struct(*keys).alias("group"), "ts", *columns)
    keyed_samples = scratch.stage(keyed_samples, "series").withColumn(
        "day", F.struct(day_of("ts"))
    )
    spans = scratch.stage(_assign_spans(keyed_samples), "spans")
    num_partitions = estimate_num_partitions(df.sparkSession, keyed_samples.count())
    can_broadcast = fits_broadcast(spans)
    short_series_samples = join_lookup(
        keyed_samples, spans, _DAY_KEY, "left_anti", fits=can_broadcast
    )
    short_series = _explode_channels(
        _collect_series(short_series_samples, ["group"], columns, num_partitions),
        ["group"],
        columns,
    )
    long_series = _collect_series_by_span(
        join_lookup(keyed_samples, spans, _DAY_KEY, fits=can_broadcast),
        columns,
        max_lag,
        num_partitions,
    )
    series = short_series.withColumn("n_old", F.lit(0)).union(long_series)

    def slice_block(start: Column) -> Column:
        overlap_size = F.least(start, F.lit(max_lag))
        slices = {
            name: F.slice(name, start - overlap_size + 1, overlap_size + _BLOCK_SIZE)
            for name in _ARRAY_COLUMNS
        }
        return F.struct(overlap_size.alias("lead"), *named(slices))

    block_starts = F.sequence("n_old", F.size("readings"), F.lit(_BLOCK_SIZE))
    return (
        series.select(
            "group.*", "channel", F.inline(F.transform(block_starts, slice_block))
        )
        .select("*", F.posexplode("readings").alias("index", "reading"))
        .filter(F.col("index") >= F.col("lead"))
        .withColumn("ts", F.expr(lag_sql(0, "times")))
    )
