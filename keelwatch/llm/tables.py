"""Table operations that the corpus operators share. None of them runs Python on executors."""

from collections.abc import Callable, Mapping, Sequence
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch import scratch
from keelwatch.operators.relational import join_lookup, named
from keelwatch.session import overriding

# The most rows of one key that have to meet in a task. A key that has more is crowded.
ROWS_PER_SALT = 64

_STAGING_SETTINGS = {
    # A hot key's share of a join is split among tasks, even at the price of another shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Once a table is staged, nothing reads the shuffles that made it.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def staged(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Have an operator of many steps run when it is called, and leave only its result on disk."""

    @wraps(operator)
    def run(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        spark = rows.sparkSession
        with overriding(spark, _STAGING_SETTINGS):
            return scratch.stage_outcome(
                spark, operator.__name__, lambda: operator(rows, *args, **kwargs)
            )

    return run


def stage_with_row_ids(rows: DataFrame, label: str) -> DataFrame:
    """The rows, staged with a unique ``row_no``, which breaks ties and survives retried tasks."""
    return scratch.stage(
        rows.withColumn("row_no", F.monotonically_increasing_id()), label
    )


def with_prefix_sums(
    rows: DataFrame, order: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add, under each amount's name, its sum over all earlier rows in an order without ties.

    The rows are range-sorted and summed within each range. Only the ranges' totals, one row for
    each shuffle partition, meet in one task.
    """
    ranged = rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    ranged = scratch.stage(ranged, "ranges")

    def earlier(amount: Column, window: Window) -> Column:
        return (
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - amount
        )

    totals = ranged.groupBy("range").agg(
        *named({n: F.sum(a) for n, a in amounts.items()})
    )
    starts = named(
        {name: earlier(F.col(name), Window.orderBy("range")) for name in amounts}
    )
    within = Window.partitionBy("range").orderBy(*order)
    return (
        ranged.join(F.broadcast(totals.select("range", *starts)), "range")
        .withColumns(
            {name: F.col(name) + earlier(a, within) for name, a in amounts.items()}
        )
        .drop("range")
    )


def find_skewed_keys(rows: DataFrame) -> DataFrame:
    """The values of the struct ``key`` that more rows have than one lane holds."""
    counts = rows.groupBy("key").count()
    return scratch.stage(
        counts.filter(F.col("count") > ROWS_PER_SALT).select("key"), "crowded-keys"
    )


def transform_skewed_rows(
    rows: DataFrame, crowded: DataFrame, treat: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace the rows whose ``key`` is ``crowded`` by what ``treat`` makes of them."""
    if crowded.isEmpty():
        return rows
    rest, crowds = (
        join_lookup(rows, crowded, ["key"], how) for how in ("left_anti", "left_semi")
    )
    treated = scratch.stage_outcome(rows.sparkSession, "crowds", lambda: treat(crowds))
    return rest.unionByName(treated)


def salt_skewed_keys(
    rows: DataFrame, crowded: DataFrame, *order: Column | str
) -> DataFrame:
    """Add the field ``lane`` to the struct ``key``, so that no key is ``crowded`` any more.

    A key's rows fill its lanes from 0, in the given order. A hash couldn't part rows that are
    equal, so they are counted off by ranges, in as many tasks as they need.
    """

    def deal(crowds: DataFrame) -> DataFrame:
        ranked = with_prefix_sums(
            stage_with_row_ids(crowds, "crowd"),
            ["key", *order, "row_no"],
            rank=F.lit(1),
        )
        ranked = scratch.stage(ranked, "ranks")
        firsts = ranked.groupBy("key").agg(F.min("rank").alias("first"))
        dealt = join_lookup(ranked, firsts, ["key"], salt_by="row_no")
        lane = F.expr(f"(rank - first) div {ROWS_PER_SALT}")
        return dealt.withColumn("lane", lane).select(*crowds.columns)

    dealt = transform_skewed_rows(
        rows.withColumn("lane", F.lit(0).cast("long")), crowded, deal
    )
    return dealt.withColumn("key", F.struct("key.*", "lane")).drop("lane")


def join_decisions(
    docs: DataFrame, decisions: DataFrame, identity: Mapping[str, Column]
) -> DataFrame:
    """Pair each row with its row of ``decisions``, as the structs ``document`` and ``decision``.

    ``identity`` tells how some columns of the decisions follow from a document. Nulls are equal.
    Rows that it can't tell apart get one decision each, so that repeated rows don't multiply.
    However many of those there are, only a lane of them is gathered at a time.
    """
    choices = decisions.select(
        F.struct(*identity).alias("key"), F.struct("*").alias("decision")
    )
    rows = docs.select(
        F.struct(*named(identity)).alias("key"), F.struct("*").alias("document")
    )
    crowded = find_skewed_keys(choices)
    rows = salt_skewed_keys(rows, crowded)
    choices = salt_skewed_keys(choices, crowded)
    choices = choices.groupBy("key").agg(
        F.sort_array(F.collect_list("decision")).alias("all")
    )
    # With keys of exactly one type, the window and the join share one shuffle of the documents.
    rows = rows.withColumn("key", F.col("key").cast(choices.schema["key"].dataType))
    rows = rows.withColumn(
        "repeat", F.row_number().over(Window.partitionBy("key").orderBy("key"))
    )
    return rows.join(choices, "key").select(
        "document", F.element_at("all", F.col("repeat")).alias("decision")
    )
