"""Patterns in the alert history: sessions, bursts, rankings, sequences and association rules."""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch import scratch
from keelwatch.functions.clock import day_of, epoch_seconds, month_of
from keelwatch.operators.alerts import SEVERITIES, is_severe
from keelwatch.operators.registry import with_model
from keelwatch.operators.timeline import Sessionizer, drop_null_timestamps

# Minimum number of alerts within an hour that counts as a burst.
BURST_THRESHOLD = 5


def sessionize_alerts(alerts: DataFrame, max_gap: int = 1800) -> DataFrame:
    """Sessionize alerts by asset and code, splitting on gaps longer than ``max_gap`` seconds."""
    severities = F.lit(list(SEVERITIES))
    rank = F.nullif(F.array_position(severities, F.col("severity")), F.lit(0)).cast(
        "int"
    )
    counts_by_second = (
        drop_null_timestamps(alerts)
        .groupBy("asset", "code", "ts")
        .agg(F.count("*").alias("n_alerts"), F.min(rank).alias("rank"))
    )
    sessionizer = Sessionizer(
        ["asset", "code"], {"n_alerts": F.sum, "rank": F.min}, max_gap=max_gap
    )
    worst_severity = F.get(severities, F.col("rank") - 1)
    return (
        sessionizer.find(counts_by_second)
        .withColumn("worst_severity", worst_severity)
        .drop("rank")
    )


def count_in_sliding_windows(alerts: DataFrame) -> DataFrame:
    """Count each asset's alerts in one-hour windows that slide every 15 minutes."""
    return (
        alerts.groupBy("asset", F.window("ts", "1 hour", "15 minutes"))
        .agg(
            F.count("*").alias("n_alerts"),
            F.count_if(is_severe()).alias("n_high"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn("window_start", F.col("window.start"))
        .select("asset", "window_start", "n_alerts", "n_high", "first_ts", "last_ts")
    )


def merge_window_counts(partial_counts: DataFrame) -> DataFrame:
    """Merge partial ``count_in_sliding_windows`` results into one row per asset and window."""
    aggregates = {
        "n_alerts": F.sum,
        "n_high": F.sum,
        "first_ts": F.min,
        "last_ts": F.max,
    }
    grouped = partial_counts.groupBy("asset", "window_start")
    return grouped.agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregates.items())
    )


def rank_top_codes(
    alerts: DataFrame, registry: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most frequent codes per model and month, with their share of alerts."""
    asset_counts = (
        drop_null_timestamps(alerts)
        .groupBy("asset", month_of("ts").alias("month"), "code")
        .count()
    )
    code_counts = (
        with_model(asset_counts, registry)
        .groupBy(F.struct("model", "month").alias("chart"), "code")
        .agg(F.sum("count").alias("n_alerts"), F.count("*").alias("n_assets"))
    )
    totals = code_counts.groupBy("chart").agg(F.sum("n_alerts").alias("total"))
    rank = F.row_number().over(
        Window.partitionBy("chart").orderBy(F.desc("n_alerts"), "code")
    )
    return (
        code_counts.withColumn("place", rank)
        .filter(F.col("place") <= top_n)
        .join(totals, "chart")
        .withColumn("share", F.col("n_alerts") / F.col("total"))
        .select("chart.*", "place", "code", "n_alerts", "n_assets", "share")
    )


def estimate_assets_per_code(alerts: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate monthly and cumulative distinct asset counts per code with HyperLogLog sketches.

    At the default precision the standard error is under one percent.
    """
    cumulative_sketch = F.hll_union_agg("assets").over(
        Window.partitionBy("code").orderBy("month")
    )
    return (
        drop_null_timestamps(alerts)
        .groupBy("code", month_of("ts").alias("month"))
        .agg(
            F.count("*").alias("n_alerts"),
            F.hll_sketch_agg(F.xxhash64("asset"), precision_bits).alias("assets"),
        )
        .withColumn("engines_in_month", F.hll_sketch_estimate("assets"))
        .withColumn("engines_to_date", F.hll_sketch_estimate(cumulative_sketch))
        .drop("assets")
    )


def find_following_codes(alerts: DataFrame, max_gap: int = 600) -> DataFrame:
    """Compute how often and how soon each code is followed by each other code on the same asset.

    Time is split into buckets of ``max_gap`` seconds. Each occurrence gets one probe row per other
    code in its own or the next bucket, and a running minimum finds that code's next timestamp.
    This avoids a pairwise self-join, so row counts stay linear in the alerts of chattering codes.
    """
    second = F.col("second")
    bucket = F.floor(second / max_gap)
    partition_keys = ["asset", "slot", "next_code"]
    occurrences = (
        drop_null_timestamps(alerts)
        .select("asset", "code", epoch_seconds(F.col("ts")).alias("second"))
        .distinct()
    )
    candidates = occurrences.select(
        "asset",
        F.explode(F.array(bucket - 1, bucket)).alias("slot"),
        F.col("code").alias("next_code"),
        second,
        second.alias("next_second"),
    )
    probes = (
        occurrences.withColumn("slot", bucket)
        .join(
            candidates.select(*partition_keys).distinct().hint("merge"),
            ["asset", "slot"],
        )
        .filter(F.col("code") != F.col("next_code"))
    )
    lookahead_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(second.desc(), F.col("next_second").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    pair_stats = (
        probes.unionByName(candidates, allowMissingColumns=True)
        .withColumn("wait", F.min("next_second").over(lookahead_window) - second)
        .filter(F.col("code").isNotNull() & (F.col("wait") <= max_gap))
        .groupBy("code", "next_code")
        .agg(
            F.count("*").alias("n_followed"),
            F.avg("wait").alias("mean_wait_seconds"),
            F.count_distinct("asset").alias("n_assets"),
        )
    )
    share = (F.col("n_followed") / F.col("count")).alias("share")
    return pair_stats.join(occurrences.groupBy("code").count(), "code").select(
        "code", "next_code", "n_followed", share, "mean_wait_seconds", "n_assets"
    )


def _mine_frequent_code_sets(
    items: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Mine sorted ``codes`` itemsets found in at least ``min_baskets`` (asset, day) baskets.

    Uses Apriori: only frequent itemsets are extended, and only by codes that were frequent with the
    same prefix (``stem``). A basket's rare codes are never collected or combined, however many it
    has.
    """
    candidates = items.withColumn("stem", F.array().cast("array<string>"))
    levels = []
    for _ in range(max_size):
        candidates = candidates.withColumn(
            "codes", F.array_append("stem", F.col("code"))
        )
        counts = candidates.groupBy("codes").agg(F.count("*").alias("n_baskets"))
        frequent = scratch.stage(
            counts.filter(F.col("n_baskets") >= min_baskets), "code-sets"
        )
        levels.append(frequent)
        candidates = (
            candidates.join(frequent, "codes", "left_semi")
            .groupBy("asset", "day", "stem")
            .agg(F.collect_list("code").alias("options"))
            .withColumn("last", F.explode("options"))
            .withColumn("stem", F.array_append("stem", F.col("last")))
            .withColumn(
                "code",
                F.explode(F.filter("options", lambda code: code > F.col("last"))),
            )
        )
    return reduce(DataFrame.union, levels)


def mine_association_rules(
    alerts: DataFrame,
    min_baskets: int = 3,
    support_divisor: int = 500,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules with one or two antecedent codes from (asset, day) baskets.

    A rule needs at least ``min_baskets`` baskets and a support of at least ``1 / support_divisor``.
    """
    items = (
        drop_null_timestamps(alerts)
        .select("asset", day_of("ts").alias("day"), "code")
        .distinct()
    )
    items = scratch.stage(items, "basket-items")
    total_baskets = items.select("asset", "day").distinct().count()
    code_sets = _mine_frequent_code_sets(
        items, max(min_baskets, math.ceil(total_baskets / support_divisor)), max_size=3
    )
    singletons = code_sets.filter(F.size("codes") == 1).select(
        F.col("codes")[0], "n_baskets"
    )
    return (
        code_sets.select("*", F.explode("codes").alias("consequent"))
        .withColumn("antecedent", F.array_remove("codes", F.col("consequent")))
        .join(code_sets.toDF("antecedent", "n_antecedent"), "antecedent")
        .join(singletons.toDF("consequent", "n_consequent"), "consequent")
        .withColumn("confidence", F.col("n_baskets") / F.col("n_antecedent"))
        .filter(F.col("confidence") >= min_confidence)
        .select(
            F.get("antecedent", 0).alias("code_a"),
            F.get("antecedent", 1).alias("code_b"),
            "consequent",
            "n_baskets",
            "confidence",
            (F.col("confidence") * total_baskets / F.col("n_consequent")).alias("lift"),
        )
    )
