"""Order-dependent time series operators that never sort a whole series in one task.

A series has at most one row per second, so a daily partition has at most 86,400 rows regardless of
data skew across engines. Each operator sorts such bounded partitions independently, then handles
the boundaries with a few rows per partition. Samples must have a non-null ``ts``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.functions.clock import (
    DAY,
    day_of,
    epoch_seconds,
    seconds_interval,
    seconds_between,
)
from keelwatch.operators.relational import named

# Maps each column to an aggregate function that can merge its own partial results: sum, min or max.
Measures = Mapping[str, Callable[[str], Column]]


def drop_null_timestamps(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``ts``."""
    return df.filter(F.col("ts").isNotNull())


def max_timestamp_subquery(df: DataFrame) -> Column:
    """Return the table's maximum ``ts`` as a scalar subquery."""
    return df.select(F.max("ts")).scalar()


def _build_agg_exprs(measures: Measures) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in measures.items()]


def _replicate_to_adjacent_day(df: DataFrame, offset: int) -> DataFrame:
    """Add ``day``, and replicate each row to the day ``offset`` seconds away if that differs."""
    if abs(offset) > DAY:
        raise ValueError("Rows can be matched across at most a day.")
    row_day = day_of("ts")
    offset_day = day_of(F.col("ts") + seconds_interval(offset))
    days = F.when(row_day == offset_day, F.array(row_day)).otherwise(
        F.array(row_day, offset_day)
    )
    return df.select("*", F.posexplode(days).alias("copy_no", "day"))


def with_next(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], max_gap: int
) -> DataFrame:
    """Add ``day``, plus ``step_seconds`` and ``next_<column>`` from the next row of the series.

    The lead columns are null unless the next row is within ``max_gap`` seconds (at most one day).
    """
    day_window = Window.partitionBy(*keys, "day").orderBy("ts")
    step = seconds_between(F.col("ts"), F.lead("ts").over(day_window))
    lead_cols = {"step_seconds": step} | {
        f"next_{c}": F.lead(c).over(day_window) for c in columns
    }
    is_within_gap = F.col("step_seconds") <= max_gap
    return (
        _replicate_to_adjacent_day(df, -max_gap)
        .withColumns(lead_cols)
        .filter(F.col("copy_no") == 0)
        .withColumns({name: F.when(is_within_gap, F.col(name)) for name in lead_cols})
        .drop("copy_no")
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_col: str, block: Column
) -> DataFrame:
    """Add ``prev_<column>`` from the previous row by ``order_col``, with no limit on the gap.

    ``block`` partitions the series into bounded ranges, such as days. The last row of each block is
    carried forward to the series' next non-empty block.
    """
    value_cols = [name for name in df.columns if name not in keys]
    blocks_df = df.withColumn("block", block)
    carryover_df = (
        blocks_df.groupBy(*keys, "block")
        .agg(*(F.max_by(name, order_col).alias(name) for name in value_cols))
        .withColumn(
            "block", F.lead("block").over(Window.partitionBy(*keys).orderBy("block"))
        )
        .filter(F.col("block").isNotNull())
    )
    block_window = Window.partitionBy(*keys, "block").orderBy(order_col)
    return (
        blocks_df.withColumn("is_own", F.lit(True))
        .unionByName(carryover_df, allowMissingColumns=True)
        .withColumns(
            {f"prev_{name}": F.lag(name).over(block_window) for name in value_cols}
        )
        .filter("is_own")
        .drop("block", "is_own")
    )


@dataclass(frozen=True)
class Sessionizer:
    """Splits series into sessions: consecutive rows with equal ``state`` and gaps up to ``max_gap``.

    A row whose boolean measure ``opener`` is true always starts a new session. Each session has its
    keys and state, ``start_ts``, ``end_ts`` and aggregated ``measures``. Only sessions that match
    the SQL predicate ``keep`` are returned.
    """

    keys: Sequence[str]
    measures: Measures
    state: Sequence[str] = ()
    max_gap: int | None = None
    opener: str | None = None
    keep: str = "true"

    def find(self, df: DataFrame) -> DataFrame:
        """Sessionize the rows, which must be unique by keys and timestamp."""
        return self.stitch(self.pieces(df))

    def pieces(self, df: DataFrame) -> DataFrame:
        """Compute partial sessions per day. Those flagged ``at_edge`` may extend to another day."""
        day_window = Window.partitionBy(*self.keys, "day").orderBy("start_ts")
        at_edge = (
            F.lag("end_ts").over(day_window).isNull()
            | F.lead("end_ts").over(day_window).isNull()
        )
        intervals = df.withColumns(
            {"day": day_of("ts"), "start_ts": F.col("ts"), "end_ts": F.col("ts")}
        ).withColumn("at_edge", at_edge)
        partial_sessions = self._fuse(
            intervals, "day", F.lit(True), F.max("at_edge").alias("at_edge")
        )
        return partial_sessions.filter(F.col("at_edge") | F.expr(self.keep))

    def stitch(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge sessions across days. Only each day's first and last go to a series-wide task."""
        keyed_df = partial_sessions.withColumn(
            "lane", F.when(~F.col("at_edge"), F.col("day"))
        )
        merge_window = Window.partitionBy(*self.keys, "lane").orderBy("start_ts")
        is_new_day = F.lag("day").over(merge_window) != F.col("day")
        return self._fuse(keyed_df, "lane", is_new_day).drop("lane").filter(self.keep)

    def _fuse(
        self,
        intervals: DataFrame,
        partition_col: str,
        can_merge: Column,
        *extra_aggs: Column,
    ) -> DataFrame:
        window = Window.partitionBy(*self.keys, partition_col).orderBy("start_ts")
        for name in self.state:
            can_merge &= F.lag(name).over(window) == F.col(name)
        if self.opener:
            can_merge &= ~F.col(self.opener)
        if self.max_gap is not None:
            can_merge &= F.col("start_ts") <= F.lag("end_ts").over(
                window
            ) + seconds_interval(self.max_gap)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            intervals.withColumn("is_start", ~can_merge.eqNullSafe(True))
            .withColumn("run_no", F.count_if("is_start").over(running_window))
            .groupBy(*self.keys, partition_col, "run_no", *self.state)
            .agg(
                *_build_agg_exprs(
                    {"start_ts": F.min, "end_ts": F.max, **self.measures}
                ),
                *extra_aggs,
            )
            .drop("run_no")
        )


def join_as_of(
    events: DataFrame, samples: DataFrame, columns: Sequence[str], max_age: int
) -> DataFrame:
    """Add ``sample_ts`` and ``columns`` from the asset's latest sample at or before each event.

    They are null if that sample is over ``max_age`` seconds old or the event has no timestamp.
    Samples and distinct event timestamps are unioned and forward-filled to avoid a range join.
    """
    sample = F.struct(F.col("ts").alias("sample_ts"), *columns).alias("sample")
    event_times = (
        drop_null_timestamps(events)
        .select("asset", "ts")
        .distinct()
        .withColumn("day", day_of("ts"))
    )
    combined_df = _replicate_to_adjacent_day(
        samples.select("asset", "ts", sample), max_age
    ).unionByName(event_times, allowMissingColumns=True)
    running_window = (
        Window.partitionBy("asset", "day")
        .orderBy("ts", F.col("copy_no").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = (
        combined_df.withColumn(
            "sample", F.last("sample", ignorenulls=True).over(running_window)
        )
        .filter(F.col("copy_no").isNull())
        .filter(F.col("sample.sample_ts") >= F.col("ts") - seconds_interval(max_age))
        .select("asset", "ts", "sample.*")
    )
    return events.join(matches, ["asset", "ts"], "left")


def aggregate_around_events(
    events: DataFrame,
    samples: DataFrame,
    measures: Measures,
    start_offset: int,
    end_offset: int,
) -> DataFrame:
    """Add ``measures`` aggregated over the asset's samples in a time range around each event.

    The range runs from ``start_offset`` to ``end_offset`` seconds from the event, inclusive. Time is
    split into blocks of that length, so each range is a suffix of one block plus a prefix of the
    next. Running aggregates compute both, so the cost does not depend on how many ranges overlap.
    """
    epoch = epoch_seconds(F.col("ts"))
    # Probes mark the range's start and exclusive end, and sort before a sample in the same second.
    probes = (
        events.select("asset", "ts")
        .distinct()
        .select(
            "*",
            F.posexplode(F.array(epoch + start_offset, epoch + end_offset + 1)).alias(
                "probe", "at"
            ),
        )
    )
    combined_df = (
        samples.select("asset", epoch.alias("at"), *measures)
        .unionByName(probes, allowMissingColumns=True)
        .withColumn("block", F.floor(F.col("at") / (end_offset - start_offset + 1)))
        .withColumn("order", F.col("at") * 2 + F.col("probe").isNull().cast("int"))
    )
    block_window = Window.partitionBy("asset", "block").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_window = block_window.orderBy("order")
    suffix_window = block_window.orderBy(F.desc("order"))
    partial_aggs = {
        name: F.when(F.col("probe") == 0, agg_func(name).over(suffix_window)).otherwise(
            agg_func(name).over(prefix_window)
        )
        for name, agg_func in measures.items()
    }
    aggregated_df = (
        combined_df.select("asset", "ts", "probe", *named(partial_aggs))
        .filter(F.col("probe").isNotNull())
        .groupBy("asset", "ts")
        .agg(*_build_agg_exprs(measures))
    )
    return events.join(aggregated_df, ["asset", "ts"], "left")
