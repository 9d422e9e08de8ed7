"""Connected components over edges between 64-bit node ids, using iterative graph contraction."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch import scratch
from keelwatch.llm.arrays import splitmix64
from keelwatch.llm.tasks import ship_package

_EDGE_BATCH_SIZE = 500_000


def find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, given the edges (``a``, ``b``)."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[a] != roots[b]).any():
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _build_star_edges(edges: pa.Table, seed: int) -> pa.RecordBatch:
    """Map each node to its component's root within ``edges``, choosing roots by random priority."""
    nodes = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    priorities, first_idx, inverse = np.unique(
        splitmix64(nodes, seed).view(np.int64), True, True
    )
    roots = find_component_roots(len(first_idx), *np.split(inverse, 2))
    return pa.record_batch(
        {
            "node": nodes[first_idx],
            "root": nodes[first_idx[roots]],
            "priority": priorities[roots],
        }
    )


def _contract_partition(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGE_BATCH_SIZE:
            yield _build_star_edges(pa.Table.from_batches(buffer), seed)
            buffer = []
    if buffer:
        yield _build_star_edges(pa.Table.from_batches(buffer), seed)


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edges (``a``, ``b``) with its component's root as ``label``.

    In each iteration, every task contracts its local edges, and roots that share a node form the
    edges of the next iteration. Random priorities shrink any graph by a constant fraction per
    iteration. Each task buffers a bounded number of edges, regardless of component size.
    """
    ship_package(edges.sparkSession)
    levels: list[DataFrame] = []
    while True:
        star_edges = edges.hint("rebalance", "b").mapInArrow(
            partial(_contract_partition, len(levels)),
            "node long, root long, priority long",
        )
        star_edges = scratch.stage(star_edges, "stars")
        parents = star_edges.groupBy("node").agg(
            F.min_by("root", "priority").alias("label"),
            (F.min("root") != F.max("root")).alias("is_shared"),
        )
        levels.append(scratch.stage(parents, "parents"))
        shared_nodes = levels[-1].filter("is_shared")
        if shared_nodes.isEmpty():
            break
        edges = star_edges.join(shared_nodes, "node").filter("root != label")
        edges = edges.selectExpr("root AS a", "label AS b").distinct()
    labels = levels.pop().select("node", "label")
    for level in reversed(levels):
        joined_df = level.join(labels.toDF("label", "merged"), "label", "left")
        labels = joined_df.select("node", F.coalesce("merged", "label").alias("label"))
    return labels


def with_component_ids(
    members: DataFrame, id_column: str, edges: DataFrame
) -> DataFrame:
    """Add ``component_id``, the smallest member id in each ``node``'s connected component."""
    labels = scratch.stage(label_connected_components(edges), "labels")
    labelled_df = members.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    labelled_df = scratch.stage(labelled_df, "labelled")
    component_ids = labelled_df.groupBy("label").agg(
        F.min(id_column).alias("component_id")
    )
    return labelled_df.join(scratch.stage(component_ids, "components"), "label").drop(
        "label"
    )
