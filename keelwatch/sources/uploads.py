"""Distributed unpacking of uploaded files."""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keelwatch import scratch
from keelwatch.operators.relational import join_lookup
from keelwatch.schemas import LONG, STRING, build_schema
from keelwatch.sources import unpack

cloudpickle.register_pickle_by_value(unpack)

# File kinds that no job can process, mapped to the reason. Every scan quarantines them.
UNUSABLE_KINDS = {
    "unreadable": "It is empty, cut off, or no archive, workbook or log.",
    "unrecognised": "It has no logs, alerts or services.",
    "hidden": "Spark doesn't read a path with a part that starts with _ or a dot. Rename it.",
    "oversized": "It is larger than Spark can read as one value. Split it.",
}

_SOURCE_FILE_SCHEMA = build_schema(file_id=LONG, export_id=LONG, problem=STRING)
_SHARE_BYTES, _MAX_SHARES = 2 << 20, 8

# Takes a payload, a slice selecting its logs or sheets, and any extra arguments; yields records.
Unpacker = Callable[..., Iterator[tuple]]


class ScanResult(NamedTuple):
    """Rows parsed from readable files, and (file_id, export_id, problem) for unreadable files."""

    rows: DataFrame
    unreadable: DataFrame


def filter_by_kind(uploads: DataFrame, *kinds: str) -> DataFrame:
    """Keep uploads of the given kinds, plus unusable ones, whose intended kind is unknown."""
    is_requested_kind = F.col("kind").isin(*kinds)
    payload = F.when(is_requested_kind, F.col("payload")).otherwise(F.lit(b""))
    return uploads.where(F.col("kind").isin(*kinds, *UNUSABLE_KINDS)).withColumn(
        "payload", payload
    )


def unpack_uploads(
    uploads: DataFrame,
    unpacker: Unpacker,
    schema: StructType,
    *extra_args: Column,
    max_shares: int = 1,
) -> DataFrame:
    """Apply ``unpacker`` to each upload. A file that fails produces a row with ``problem`` set.

    Unpacking costs far more than shuffling the compressed bytes, so files are first repartitioned
    across all cores. A large file is split into tasks that each read some of its logs or sheets.
    """
    n_partitions = max(
        uploads.sparkSession.sparkContext.defaultParallelism,
        uploads.rdd.getNumPartitions(),
    )
    n_splits = F.least(
        F.floor(F.length("payload") / _SHARE_BYTES) + 1, F.lit(max_shares)
    )
    output_schema = StructType([*_SOURCE_FILE_SCHEMA, *schema])
    return (
        uploads.withColumn("share", F.explode(F.sequence(F.lit(0), n_splits - 1)))
        .select("file_id", "export_id", "payload", "share", n_splits, *extra_args)
        .repartitionById(
            n_partitions,
            F.pmod(F.hash("file_id") + F.col("share"), F.lit(n_partitions)).cast("int"),
        )
        .mapInArrow(
            partial(unpack.record_batches, unpacker, to_arrow_schema(output_schema)),
            output_schema,
        )
    )


def scan_uploads(
    uploads: DataFrame, unpacker: Unpacker, schema: StructType, *extra_args: Column
) -> ScanResult:
    """Unpack each upload once. If a file fails partway through, all of its records are dropped."""
    unpacked = unpack_uploads(
        uploads, unpacker, schema, *extra_args, max_shares=_MAX_SHARES
    )
    unpacked = scratch.stage(unpacked, "unpacked")
    unreadable = unpacked.where(F.col("problem").isNotNull()).select(
        *_SOURCE_FILE_SCHEMA.names
    )
    rows = join_lookup(unpacked.drop("problem"), unreadable, ["file_id"], "left_anti")
    return ScanResult(rows, unreadable)


def describe_problem() -> Column:
    """Return the reason a file's ``kind`` is unusable, falling back to its ``problem`` column."""
    reasons = [
        F.when(F.col("kind") == kind, reason) for kind, reason in UNUSABLE_KINDS.items()
    ]
    return F.coalesce(*reasons, "problem")


def build_quarantine_entries(unreadable: DataFrame, uploads: DataFrame) -> DataFrame:
    """Build quarantine entries for unreadable files, including their original upload names."""
    errors = unreadable.groupBy("file_id").agg(F.min("problem").alias("problem"))
    return (
        uploads.drop("payload")
        .join(errors, "file_id")
        .withColumn("problem", describe_problem())
    )
