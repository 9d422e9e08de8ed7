"""Skew-resistant joins, reshaping and deduplication."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelwatch import scratch
from keelwatch.operators.sieve import split_by_bloom_filter
from keelwatch.session import get_broadcast_limit

_NUM_SALTS = 8
_FEWEST_BUCKETS, _BUCKET_ENTRIES = 1024, 4
# Per-row overhead in a hash table, excluding the fields.
_ROW_BYTES = 48
# Target rows per task for in-memory sorts and collects, and the minimum that justifies a task.
_TASK_ROWS, _FEWEST_TASK_ROWS = 200_000, 10_000


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def select_non_null(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` where all are non-null. Unlike ``dropna``, this is pushed to the scan."""
    return df.select(*columns).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in columns)
    )


def distinct_values_subquery(df: DataFrame) -> Column:
    """Return a one-column table's sorted, distinct non-null values as a scalar subquery."""
    return df.agg(F.sort_array(F.collect_set(df.columns[0]))).scalar()


def ensure_min_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan by ``keys`` if it has too few partitions for expensive downstream work.

    A large input already has more partitions than cores and is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *keys) if df.rdd.getNumPartitions() < cores else df


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Choose a partition count that keeps the rows per task bounded as the input grows."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, n_rows // _FEWEST_TASK_ROWS
    )
    return max(1, usable_cores, math.ceil(n_rows / _TASK_ROWS))


def fits_broadcast(df: DataFrame, copies: int = 1) -> bool:
    """Check whether the estimated in-memory size times ``copies`` is within the broadcast limit.

    This scans the DataFrame, so stage it first if it is expensive to compute. File size is not a
    usable estimate, since repeated values compress to almost nothing.
    """
    size_exprs = [str(_ROW_BYTES + 8 * len(df.columns))]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0L)")
        elif "<" in dtype:
            size_exprs.append(f"coalesce(2L * octet_length(to_json(`{name}`)), 0L)")
    total_bytes = df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
    return total_bytes * copies <= get_broadcast_limit(df.sparkSession)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: str | None = None,
    fits: bool | None = None,
) -> DataFrame:
    """Join a fact table to a lookup table, choosing the join strategy by the lookup's size.

    A lookup within the broadcast limit is broadcast to avoid shuffling the facts. Its size is
    measured unless the caller passes ``fits``. A larger lookup uses a sort-merge join, optionally
    salted on the facts' ``salt_by`` column to spread each key over several tasks. Adaptive query
    execution splits any partition that is still too large.
    """
    if fits_broadcast(lookup) if fits is None else fits:
        return facts.join(F.broadcast(lookup), list(on), how)
    if salt_by:
        facts = facts.withColumn("salt", F.pmod(F.hash(salt_by), F.lit(_NUM_SALTS)))
        lookup = lookup.withColumn("salt", F.explode(F.lit(list(range(_NUM_SALTS)))))
        on = [*on, "salt"]
    return facts.join(lookup.hint("merge"), list(on), how).drop("salt")


def with_matched_values(df: DataFrame, values: Column, entries: DataFrame) -> DataFrame:
    """Add ``listed``, the elements of each row's ``values`` array found in a one-column table.

    If ``entries`` fits the broadcast limit, it becomes a hash table in a subquery, which avoids
    shuffling ``df`` and keeps the lookup cost per row constant. Otherwise it is first filtered to
    the entries that occur in ``df``, falling back to a join only if it is still too large.
    """

    def filter_matches(candidates: DataFrame) -> DataFrame:
        return candidates.join(entries.hint("merge"), "entry", "left_semi")

    entries = entries.toDF("entry").filter(F.col("entry").isNotNull())
    if not (fits := fits_broadcast(entries)):
        _, candidates = split_by_bloom_filter(
            df.select(F.explode(values).alias("entry")), entries
        )
        entries = scratch.stage(
            filter_matches(candidates.distinct()), "occurring-entries"
        )
        fits = fits_broadcast(entries)
    if not fits:
        df = df.withColumn("sought", values)
        exploded = (
            df.select("sought").distinct().withColumn("entry", F.explode("sought"))
        )
        _, candidates = split_by_bloom_filter(exploded, entries)
        matches = (
            filter_matches(candidates)
            .groupBy("sought")
            .agg(F.collect_list("entry").alias("listed"))
        )
        joined = df.join(matches.hint("merge"), "sought", "left").drop("sought")
        return joined.withColumn("listed", F.coalesce("listed", F.array()))

    n_buckets = max(_FEWEST_BUCKETS, entries.count() // _BUCKET_ENTRIES)

    def get_bucket_id(value: Column) -> Column:
        return F.pmod(F.hash(value), F.lit(n_buckets))

    buckets = (
        entries.withColumn("id", get_bucket_id(F.col("entry")))
        .unionByName(df.sparkSession.range(n_buckets), allowMissingColumns=True)
        .coalesce(1)
        .groupBy("id")
        .agg(F.collect_set("entry").alias("entries"))
    )
    hash_table = buckets.agg(
        F.sort_array(F.collect_list(F.struct("id", "entries"))).entries
    ).scalar()
    matched = F.filter(
        values,
        lambda value: F.array_contains(F.get("listed", get_bucket_id(value)), value),
    )
    return df.withColumn("listed", hash_table).withColumn("listed", matched)


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in the given order.

    Spark also applies the limit of one on the map side, so a skewed key shuffles only one row
    per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") == 1).drop("place")


def unpivot_readings(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], variable_col: str
) -> DataFrame:
    """Unpivot ``columns`` to rows of keys, column name and ``reading``, dropping null readings."""
    unpivoted = df.unpivot(list(keys), list(columns), variable_col, "reading")
    return unpivoted.filter(F.col("reading").isNotNull())


def aggregate_per_column(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    variable_col: str,
    measures: Mapping[str, str],
) -> DataFrame:
    """Apply the same aggregates to each of ``columns``, returning one row per group and column.

    Measures are SQL templates with ``{0}`` as the column placeholder. Unpivoting happens after the
    aggregation, so each input row is hashed once rather than once per column.
    """
    fields = ", ".join(f"{measure} AS {name}" for name, measure in measures.items())
    wide = df.groupBy(*keys).agg(
        *(F.expr(f"struct({fields.format(c)}) AS {c}") for c in columns)
    )
    unpivoted = wide.unpivot(list(keys), list(columns), variable_col, "measures")
    return unpivoted.select(*keys, variable_col, "measures.*")


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so they are evaluated once, even if later filters reference them.

    Predicate pushdown moves a filter below a plain projection by duplicating the expression.
    Filters on a generator's output are not pushed down.
    """
    return df.select("*", F.inline(F.array(F.struct(*named(columns)))))
