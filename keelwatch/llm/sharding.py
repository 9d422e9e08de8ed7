"""Hilbert curve sharding, so that a filter on any clustering column can prune most shards."""

from collections.abc import Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch import scratch
from keelwatch.llm.tables import (
    join_decisions,
    stage_with_row_ids,
    staged,
    with_prefix_sums,
)
from keelwatch.llm.tasks import ship_package
from keelwatch.operators.relational import join_lookup, named

_ROW_OVERHEAD_BYTES = 16


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute each point's Hilbert index from one coordinate array per axis (Skilling, 2004)."""
    axes = [np.array(values, np.int64) for values in coordinates]
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = axis >> bit & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are the Gray code of the index.
    index = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def row_size_bytes() -> Column:
    """Return the row size: the UTF-8 byte length of ``text`` plus 16 bytes of overhead."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_OVERHEAD_BYTES
    )


def _identity_columns() -> dict[str, Column]:
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return {"doc_id": F.col("doc_id"), "text_crc32": checksum}


def _part(total_weight: int, num_buckets: int) -> Column:
    """Return the equal-weight bucket containing the midpoint of a row's cumulative weight range."""
    return F.expr(
        f"CAST(2 * before + weight AS DECIMAL(20)) * {num_buckets} div {2 * total_weight}"
    )


@staged
def place_in_shards(
    docs: DataFrame,
    shards: int,
    dimensions: Sequence[Column | str],
    balance: Literal["bytes", "rows"] = "bytes",
    bits: int = 8,
) -> DataFrame:
    """Sort rows along a Hilbert curve over ``dimensions`` and split them into balanced shards.

    Dimensions can be of any orderable type. Each is quantised into ``2 ** bits`` equal-weight cells
    using its exact distribution, nulls first. Ties on the curve are broken by id, so a hot cell can
    span many shards. Each shard is within one document of the mean size in bytes, or within one
    row of the mean row count, depending on ``balance``.

    Returns one row per input row, including duplicates and null ids: ``doc_id``, ``text_crc32``,
    ``size``, ``curve_index``, ``shard`` and ``slot`` (the gapless, 0-based position in the shard).
    """
    if not 0 < bits * len(dimensions) < 64:
        raise ValueError("The bits of all dimensions together must number 1 to 63.")
    ship_package(docs.sparkSession)
    weight = {"bytes": row_size_bytes(), "rows": F.lit(1)}[balance]
    axes = [f"axis_{n}" for n in range(len(dimensions))]
    # Wrap each dimension in a struct to make the joins null-safe.
    axis_columns = {
        axis: F.struct(dimension) for axis, dimension in zip(axes, dimensions)
    }
    columns = (
        _identity_columns()
        | {"size": row_size_bytes(), "weight": weight}
        | axis_columns
    )
    points = rows = stage_with_row_ids(docs.select(*named(columns)), "points")
    total_weight = rows.agg(F.sum("weight")).first()[0] or 1

    for axis in axes:
        weights = rows.groupBy(axis).agg(F.sum("weight").alias("weight"))
        ranked = with_prefix_sums(weights, [axis], before=F.col("weight"))
        cells = scratch.stage(
            ranked.select(axis, _part(total_weight, 2**bits).alias("cell")), "cells"
        )
        points = join_lookup(points, cells, [axis], salt_by="row_no")
        points = points.drop(axis).withColumnRenamed("cell", axis)

    @F.arrow_udf("long")
    def curve_index(*coordinates: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index([values.to_numpy() for values in coordinates], bits)
        )

    points = points.withColumn("curve_index", curve_index(*axes)).drop(*axes)
    points = scratch.stage(points, "curve")
    order_by = ["curve_index", *_identity_columns(), "row_no"]
    ranked = with_prefix_sums(points, order_by, before=F.col("weight"), rank=F.lit(1))
    assignments = scratch.stage(
        ranked.withColumn("shard", _part(total_weight, shards).cast("int")), "placed"
    )
    min_ranks = assignments.groupBy("shard").agg(F.min("rank").alias("first"))
    slot = (F.col("rank") - F.col("first")).alias("slot")
    assignments = join_lookup(assignments, min_ranks, ["shard"], salt_by="row_no")
    return assignments.select(
        *_identity_columns(), "size", "curve_index", "shard", slot
    )


def write_shards(docs: DataFrame, assignments: DataFrame, output_dir: str) -> None:
    """Write assigned rows to a new Parquet directory, partitioned by ``shard``, sorted by ``slot``.

    Existing ``shard`` and ``slot`` columns are replaced. Pruning relies on Parquet file statistics.
    """
    rows = join_decisions(docs.drop("shard", "slot"), assignments, _identity_columns())
    rows = rows.select("document.*", "decision.shard", "decision.slot")
    rows.sort("shard", "slot").write.partitionBy("shard").parquet(output_dir)
