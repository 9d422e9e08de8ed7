"""Upsert new samples into the stored history, which has one row per asset and second."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType

from keelwatch import scratch
from keelwatch.channels import STANDARD_CHANNELS
from keelwatch.functions.clock import DAY, seconds_interval
from keelwatch.operators.derived import with_exhaust_diff
from keelwatch.operators.relational import fits_broadcast, join_lookup
from keelwatch.operators.samples import latest_samples
from keelwatch.operators.sieve import split_by_bloom_filter
from keelwatch.operators.timeline import max_timestamp_subquery, drop_null_timestamps
from keelwatch.schemas import TELEMETRY

RETENTION_DAYS = 180

SAMPLE_KEY = ["asset", "ts"]


def retention_cutoff(history: DataFrame, days: int = RETENTION_DAYS) -> Column:
    """Return the oldest timestamp to retain: ``days`` before the latest sample fleet-wide."""
    return history.select(F.max("ts") - seconds_interval(days * DAY)).scalar()


def retain_recent(history: DataFrame, days: int | None = RETENTION_DAYS) -> DataFrame:
    """Return rows at or after the retention cutoff, or all timestamped rows if ``days`` is None."""
    if days is None:
        return drop_null_timestamps(history)
    return history.filter(F.col("ts") >= retention_cutoff(history, days))


def count_retention_outcomes(
    history: DataFrame, days: int = RETENTION_DAYS
) -> DataFrame:
    """Count the rows per asset that are retained, expired, or dropped for a null timestamp."""
    is_retained = F.col("ts") >= F.col("cutoff")
    return (
        history.withColumn("cutoff", retention_cutoff(history, days))
        .groupBy("asset", "cutoff")
        .agg(
            F.count_if(is_retained).alias("n_kept"),
            F.count_if(~is_retained).alias("n_expired"),
            F.count_if(F.col("ts").isNull()).alias("n_untimed"),
            F.min(F.when(is_retained, F.col("ts"))).alias("first_kept_ts"),
        )
    )


def union_with_schema_evolution(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union by column name, filling missing columns with null and widening numeric types.

    A column that is a string on either side is cast to string on both, so no conversion fails.
    """
    fields = [*left.schema, *right.schema]
    string_columns = {
        field.name for field in fields if isinstance(field.dataType, StringType)
    }

    def align_string_columns(df: DataFrame) -> DataFrame:
        atomic_columns = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
        return df.withColumns(
            {c: F.col(c).cast("string") for c in atomic_columns if c in string_columns}
        )

    return align_string_columns(left).unionByName(
        align_string_columns(right), allowMissingColumns=True
    )


def upsert_samples(history: DataFrame, samples: DataFrame) -> DataFrame:
    """Upsert the latest staged sample for each key into the stored history.

    Stored rows are already unique, so they only need an anti-join against the new keys, of which
    only late-arriving ones can match. If the keys can be broadcast, the history is not shuffled.
    Otherwise, only the rows that a Bloom filter of the keys flags as possible matches are shuffled.
    """
    keys = samples.select(*SAMPLE_KEY)
    if not (can_broadcast := fits_broadcast(keys)):
        keys = scratch.stage(
            keys.filter(F.col("ts") <= max_timestamp_subquery(history)).distinct(),
            "late-keys",
        )
        can_broadcast = fits_broadcast(keys)
    if can_broadcast:
        unchanged = join_lookup(history, keys, SAMPLE_KEY, "left_anti", fits=True)
    else:
        non_matches, possible_matches = split_by_bloom_filter(history, keys)
        false_positives = join_lookup(
            possible_matches, keys, SAMPLE_KEY, "left_anti", fits=False
        )
        unchanged = false_positives.unionByName(non_matches)
    return with_exhaust_diff(
        union_with_schema_evolution(unchanged, latest_samples(samples))
    )


def replay_backlog(
    history: DataFrame,
    samples: DataFrame,
    last_export_id: Column,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Merge a backlog as if each export ran separately, applying retention before its upsert.

    Retention never removes the latest row, so the cutoff only moves forward and the last run's
    cutoff supersedes all earlier ones. Any backlog therefore needs just one upsert and one filter.
    """
    prior_samples = samples.filter(F.col("export_id") < last_export_id)
    cutoff = retention_cutoff(
        history.select("ts").union(prior_samples.select("ts")), days
    )
    merged = upsert_samples(drop_null_timestamps(history), samples)
    return merged.filter(
        (F.col("ts") >= cutoff) | (F.col("export_id") == last_export_id)
    )


def history_changes(
    history: DataFrame, samples: DataFrame, days: int = RETENTION_DAYS
) -> DataFrame:
    """Return a merge's inserts, updates and expirations, with the new standard channel values."""
    channels = F.struct(*STANDARD_CHANNELS)
    old, new = F.col("old"), F.col("new")
    joined = (
        drop_null_timestamps(history)
        .select(*SAMPLE_KEY, channels.alias("old"))
        .join(
            latest_samples(samples).select(*SAMPLE_KEY, channels.alias("new")),
            SAMPLE_KEY,
            "full",
        )
    )
    change_type = (
        F.when(old.isNull(), "insert")
        .when(
            new.isNull(),
            F.when(F.col("ts") < retention_cutoff(history, days), "expire"),
        )
        .when(old != new, "update")
    )
    changed_channels = [
        F.expr(f"if(old.{c} <=> new.{c}, NULL, '{c}')")
        for c in sorted(STANDARD_CHANNELS)
    ]
    nulled_values = [
        F.expr(f"if(new.{c} IS NULL, old.{c}, NULL)") for c in STANDARD_CHANNELS
    ]
    is_update = F.col("change") == "update"
    return (
        joined.withColumn("change", change_type)
        .dropna(subset="change")
        .select(
            *SAMPLE_KEY,
            "change",
            F.when(is_update, F.array_compact(F.array(*changed_channels))).alias(
                "changed_channels"
            ),
            F.when(is_update, F.size(F.array_compact(F.array(*nulled_values)))).alias(
                "n_blanked"
            ),
            "new.*",
        )
    )


def apply_changes(replica: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change set to a replica of the history. The operation is idempotent."""
    upserts = changes.filter(F.col("change") != "expire").select(*TELEMETRY.names)
    unchanged = (
        drop_null_timestamps(replica)
        .join(changes, SAMPLE_KEY, "left_anti")
        .select(*TELEMETRY.names)
    )
    return unchanged.unionByName(upserts)
