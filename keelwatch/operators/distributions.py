"""Exact statistics that depend on all of a group's readings: medians and sigma clipping.

Group sizes are counted first to detect skew. Small groups are processed whole, several per
partition. A large group is never collected into one task: most of it is reduced to aggregates, and
only the few readings that determine the result, those near the median or in the tails, are
co-located.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce
from itertools import takewhile

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from keelwatch import scratch
from keelwatch.operators import group_arrays
from keelwatch.operators.relational import (
    join_lookup,
    unpivot_readings,
    estimate_num_partitions,
)
from keelwatch.schemas import DOUBLE, BOOLEAN, INT, LONG, STRING, build_schema

cloudpickle.register_pickle_by_value(group_arrays)

# Prevents rounding error from flagging identical readings (zero standard deviation) as outliers.
OUTLIER_TOLERANCE = 1e-6

# Maximum number of distinct readings clipped from each tail of a group in one pass.
_TAIL_SIZE = 500
# Target rows per salt bucket. Keys with more rows than this are salted.
_LANE_ROWS = 50_000
_SUMMARY_FIELDS = {
    "grain": INT,
    "is_part": BOOLEAN,
    "parameter": STRING,
    "n": LONG,
    **dict.fromkeys(("total", "squares", "low", "high", "mean"), DOUBLE),
    "readings": ArrayType(DOUBLE),
    "counts": ArrayType(LONG),
}


def _with_salt_counts(
    df: DataFrame, keys: Sequence[str], salt_by: str
) -> tuple[DataFrame, int, bool]:
    """Add ``key_hash`` and ``lanes``, the number of salt buckets needed for that hash.

    Return the DataFrame, the number of partitions it needs and whether any key is skewed.
    """
    df = df.withColumn("key_hash", F.xxhash64(F.lit(0), *keys))
    key_counts = scratch.stage(df.groupBy("key_hash").count(), "key-sizes")
    total_rows, max_key_rows = key_counts.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    ).first()
    num_partitions = estimate_num_partitions(df.sparkSession, total_rows)
    if max_key_rows <= _LANE_ROWS:
        return df.withColumn("lanes", F.lit(1)), num_partitions, False
    salt_counts = key_counts.select(
        "key_hash", F.ceil(F.col("count") / _LANE_ROWS).alias("lanes")
    )
    df = join_lookup(df, salt_counts.where("lanes > 1"), ["key_hash"], "left", salt_by)
    return df.fillna({"lanes": 1}), num_partitions, True


def _repartition_salted(
    df: DataFrame, num_partitions: int, salt: Column, *columns: Column | str
) -> DataFrame:
    """Repartition the output of ``_with_salt_counts`` by key and salt, keeping only ``columns``.

    A key's salt buckets are assigned to consecutive partitions.
    """
    partition_id = (F.pmod("key_hash", F.lit(num_partitions)) + salt) % num_partitions
    projected = df.select(*columns, partition_id.cast("int").alias("task"))
    return projected.repartitionById(num_partitions, "task").drop("task")


def _merge_partial_summaries(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial summaries into one summary per group.

    A group's median is bounded by its lowest and highest partial medians, which are close because
    rows are distributed by hash. Only the distinct readings within those bounds are ranked.
    """
    partials = partials.withColumn("group", F.struct(*keys, "grain", "parameter"))
    window = Window.partitionBy("group")
    n = F.col("n")
    mean = F.col("mean")
    offset = mean - F.try_divide(F.sum(n * mean).over(window), F.sum(n).over(window))
    group_stats = (
        partials.withColumn("offset", offset)
        .groupBy("group")
        .agg(
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
            F.expr("sum(squares + n * offset * offset) AS squares"),
            F.min("low").alias("lowest"),
            F.max("high").alias("highest"),
        )
    )
    group_stats = scratch.stage(group_stats, "median-brackets")
    medians = (
        join_lookup(
            partials.select("group", "readings", "counts"),
            group_stats,
            ["group"],
            salt_by="counts",
        )
        .select(
            "group",
            "n",
            "lowest",
            "highest",
            F.inline(F.arrays_zip("readings", "counts")),
        )
        .where("readings <= highest")
        .groupBy("group", "n", F.greatest("readings", "lowest").alias("reading"))
        .agg(F.sum("counts").alias("count"))
        .withColumn("reached", F.sum("count").over(window.orderBy("reading")))
        .groupBy("group")
        .agg(
            F.expr("min(if(reached > (n - 1) div 2, reading, NULL)) AS low"),
            F.expr("min(if(reached > n div 2, reading, NULL)) AS high"),
        )
    )
    joined = group_stats.join(medians, "group", "left")
    return joined.select("group.*", "n", "total", "squares", "low", "high")


def describe(
    df: DataFrame, grains: Sequence[Sequence[str]], columns: Sequence[str]
) -> DataFrame:
    """Compute each column's mean, exact median, sample standard deviation, count and sum.

    Rows are grouped by the keys of each grain; keys outside a grain are null. The input is scanned
    twice. The first scan counts rows by the key prefix common to all grains. The second repartitions
    by that prefix, once for all grains, and salts skewed keys. The result is staged.
    """
    keys = list(dict.fromkeys(key for grain in grains for key in grain))
    prefix_keys = [
        names[0]
        for names in takewhile(lambda names: len(set(names)) == 1, zip(*grains))
    ]
    df, num_partitions, has_skew = _with_salt_counts(df, prefix_keys, salt_by="ts")
    salt = F.pmod(F.hash("ts", *columns), "lanes")
    is_partial = F.expr("lanes > 1 AS is_part")
    summaries = _repartition_salted(
        df, num_partitions, salt, *keys, is_partial, *columns
    ).mapInArrow(
        partial(group_arrays.summarise, keys, grains, columns),
        build_schema(
            **{key: df.schema[key].dataType for key in keys}, **_SUMMARY_FIELDS
        ),
    )
    summaries = scratch.stage(summaries, "summaries")
    if has_skew:
        merged = scratch.stage(
            _merge_partial_summaries(summaries.where("is_part"), keys), "summaries"
        )
        summaries = summaries.where("NOT is_part").select(*merged.columns).union(merged)
    return summaries.selectExpr(
        *keys,
        "try_divide(total, n) AS mean",
        "low / 2 + high / 2 AS median",
        "if(n > 1, sqrt(squares / (n - 1)), NULL) AS stddev",
        "n",
        "total",
        "parameter",
    )


def _split_tails_and_core(value_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Return each group's distinct tail readings, and the moments and bounds of the core between."""

    def select_tail(order: Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
        return value_counts.withColumn("place", rank).where(
            F.col("place") <= _TAIL_SIZE
        )

    tail_readings = F.sort_array(F.collect_set(F.struct("reading", "count"))).alias(
        "tails"
    )
    tails = (
        select_tail(F.asc("reading"))
        .union(select_tail(F.desc("reading")))
        .groupBy(*keys, "rounds", "n")
    )
    tails = scratch.stage(tails.agg(tail_readings), "tails")
    core_bounds = tails.where(F.size("tails") == 2 * _TAIL_SIZE).selectExpr(
        *keys,
        f"tails[{_TAIL_SIZE - 1}].reading AS above",
        f"tails[{_TAIL_SIZE}].reading AS below",
    )
    core = join_lookup(value_counts, core_bounds, keys, salt_by="reading")
    core = core.where("reading > above AND reading < below")
    # Centre the readings on the core's midpoint for numerical stability.
    midpoint = (F.col("above") + F.col("below")) / 2
    weight = F.col("count")
    offset = F.col("reading") - midpoint
    n = F.sum(weight)
    offset_sum = F.sum(weight * offset)
    offset_sq_sum = F.sum(weight * offset * offset)
    sum_squares = F.greatest(offset_sq_sum - offset_sum * offset_sum / n, F.lit(0.0))
    summary = F.array(
        n,
        F.max(midpoint) + offset_sum / n,
        sum_squares,
        F.min("reading"),
        F.max("reading"),
    )
    return tails.join(core.groupBy(*keys).agg(summary.alias("core")), keys, "left")


def _clip_tails(groups: DataFrame, num_stddevs: float) -> DataFrame:
    """Clip each group until it converges or the next iteration would remove core readings.

    Clipping only removes tail values, so the remaining readings span ``lowest`` to ``highest``.
    """

    def clip_group(
        values: np.ndarray, counts: np.ndarray, core: np.ndarray | None
    ) -> tuple:
        core_n, core_mean, core_sum_squares, *core_bounds = (
            (0, 0.0, 0.0) if core is None else core
        )
        n_before, iterations = counts.sum() + core_n, 0
        # Append the core's bounds as zero-weight sentinels to detect when clipping reaches it.
        values = np.append(values, core_bounds)
        counts = np.append(counts, [0] * len(core_bounds))
        while True:
            n = counts.sum() + core_n
            mean = (counts @ values + core_n * core_mean) / n
            sum_squares = counts @ (values - mean) ** 2
            sum_squares += core_sum_squares + core_n * (core_mean - mean) ** 2
            stddev = math.sqrt(sum_squares / (n - 1)) if n > 1 else math.nan
            is_outlier = (
                np.abs(values - mean) > num_stddevs * stddev + OUTLIER_TOLERANCE
            )
            if not is_outlier.any() or not counts[is_outlier].all():
                bounds = values.min(), values.max()
                return (
                    int(n),
                    int(n_before),
                    mean,
                    stddev,
                    iterations,
                    *bounds,
                    is_outlier.any(),
                )
            values = values[~is_outlier]
            counts = counts[~is_outlier]
            iterations = iterations + 1

    @F.pandas_udf(
        "n_kept long, n_before long, mean double, stddev double, new_rounds int,"
        " lowest double, highest double, is_open boolean"
    )
    def clip_udf(
        values: pd.Series, counts: pd.Series, cores: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(map(clip_group, values, counts, cores))

    clipped = groups.withColumn(
        "clipped", clip_udf("tails.reading", "tails.count", "core")
    )
    totals = {"n": F.coalesce("n", "n_before"), "rounds": F.expr("rounds + new_rounds")}
    return clipped.select("group", "parameter", "rounds", "n", "clipped.*").withColumns(
        totals
    )


def _clip_large_groups(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], num_stddevs: float
) -> DataFrame:
    """Clip groups of any size using the value counts of their readings.

    A group converges in one pass unless an entire tail is removed. Only groups that have not
    converged need another pass.
    """
    group_keys = ["group", "parameter"]
    grouped = df.select(F.struct(*keys).alias("group"), *columns)
    value_counts = unpivot_readings(grouped, ["group"], columns, "parameter").groupBy(
        *group_keys, "reading"
    )
    value_counts = value_counts.count().selectExpr(
        "*", "0 AS rounds", "bigint(NULL) AS n"
    )
    threshold = num_stddevs * F.col("stddev") + OUTLIER_TOLERANCE
    converged = []
    while True:
        value_counts = scratch.stage(value_counts, "reading-tally")
        groups = scratch.stage(
            _clip_tails(_split_tails_and_core(value_counts, group_keys), num_stddevs),
            "clipped",
        )
        converged.append(groups.where("NOT is_open"))
        if (unconverged := groups.where("is_open")).isEmpty():
            break
        inliers = (
            join_lookup(
                value_counts.drop("rounds", "n"),
                unconverged,
                group_keys,
                salt_by="reading",
            )
            .where("reading BETWEEN lowest AND highest")
            .where(F.abs(F.col("reading") - F.col("mean")) <= threshold)
        )
        value_counts = inliers.selectExpr(
            *group_keys, "reading", "count", "rounds + 1 AS rounds", "n"
        )
    return reduce(DataFrame.union, converged).selectExpr(
        "group.*",
        "parameter",
        "n_kept",
        "n - n_kept AS n_removed",
        "mean",
        "stddev",
        "rounds",
    )


def clip_outliers(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], num_stddevs: float = 3.0
) -> DataFrame:
    """Sigma-clip each column per group to convergence and return its counts, mean and stddev."""
    if num_stddevs < 1:
        raise ValueError(
            "Clipping at less than one deviation could remove every reading."
        )
    df = scratch.stage(df.select(*keys, *columns), "readings")
    df, num_partitions, has_skew = _with_salt_counts(df, keys, salt_by=columns[0])
    base_schema = build_schema(
        df.select(*keys).schema, parameter=STRING, n_kept=LONG, n_removed=LONG
    )
    clipped = _repartition_salted(
        df.where("lanes = 1"), num_partitions, F.lit(0), *keys, *columns
    ).mapInArrow(
        partial(group_arrays.clip, keys, columns, num_stddevs, OUTLIER_TOLERANCE),
        build_schema(base_schema, mean=DOUBLE, stddev=DOUBLE, rounds=INT),
    )
    if not has_skew:
        return clipped
    return clipped.union(
        _clip_large_groups(df.where("lanes > 1"), keys, columns, num_stddevs)
    )
