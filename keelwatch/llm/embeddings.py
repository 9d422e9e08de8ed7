"""Near-duplicate detection for embeddings, using a forest of random-projection spill trees."""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from statistics import NormalDist
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch import scratch
from keelwatch.llm.arrays import lengths_to_offsets, splitmix64
from keelwatch.llm.components import find_component_roots, with_component_ids
from keelwatch.llm.tables import stage_with_row_ids, staged
from keelwatch.llm.tasks import Columns, ship_package
from keelwatch.llm.tiles import compare_in_tiles
from keelwatch.operators.relational import join_lookup

_NUM_DIRECTIONS = 1024
_VECTOR_BATCH_SIZE = 1024
_ROUNDING_TOLERANCE = 1e-9


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, scaled by powers of two to avoid overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class SpillForest:
    """Spill trees in which each node splits its vectors by a random hyperplane through the origin.

    A vector within ``margin`` of the hyperplane is routed to both children. Each hyperplane is
    derived from the node's path and the seed, so the trees are never stored, and the probability
    that two vectors share a leaf depends only on the angle between them.
    """

    trees: int
    depth: int
    margin: float
    seed: int

    @classmethod
    def sized_for(
        cls,
        vectors: int,
        leaf_size: int,
        spill: float,
        cosine: float,
        recall: float,
        seed: int,
    ) -> Self:
        """Create a forest deep enough for ``leaf_size`` that achieves ``recall`` at ``cosine``."""
        normal = NormalDist()
        margin = normal.inv_cdf((1 + spill) / 2)
        depth = max(
            1, math.ceil(math.log(max(vectors / leaf_size, 1), 2 / (1 + spill)))
        )
        # A hyperplane separates two vectors if they project beyond the margin on opposite sides.
        sine = max(math.sqrt(1 - cosine**2), 1e-9)
        step = 0.005
        midpoints = np.arange(margin + step / 2, 8, step)
        density = (
            normal.pdf(x) * normal.cdf(-(margin + cosine * x) / sine) for x in midpoints
        )
        miss_probability = 1 - (1 - 2 * step * sum(density)) ** depth
        num_trees = math.ceil(
            math.log(1 - recall) / math.log(max(miss_probability, 1e-12))
        )
        return cls(num_trees, depth, margin, seed)

    def leaves(self, vectors: np.ndarray) -> pa.ListArray:
        """Return each row's leaf ids in ascending order. Each dimensionality has its own trees."""
        num_vectors, dimensions = vectors.shape
        rng = np.random.default_rng([self.seed, dimensions])
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        projections = unit_vectors @ rng.standard_normal((dimensions, _NUM_DIRECTIONS))
        rows, tree_ids = np.divmod(np.arange(num_vectors * self.trees), self.trees)
        nodes = dimensions * self.trees + tree_ids
        for _ in range(self.depth):
            projection = projections[
                rows, splitmix64(nodes, self.seed) % _NUM_DIRECTIONS
            ]
            left_mask = projection <= self.margin
            right_mask = projection >= -self.margin
            rows = np.concatenate([rows[left_mask], rows[right_mask]])
            nodes = np.concatenate([2 * nodes[left_mask], 2 * nodes[right_mask] + 1])
        offsets = lengths_to_offsets(np.bincount(rows)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, nodes[np.lexsort((nodes, rows))])


def _route_to_leaves(
    forest: SpillForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"])
        for length in lengths.unique():
            same_length_batch = batch.filter(pc.equal(lengths, length))
            for start in range(0, len(same_length_batch), _VECTOR_BATCH_SIZE):
                chunk = same_length_batch.slice(start, _VECTOR_BATCH_SIZE)
                yield chunk.append_column(
                    "leaves", forest.leaves(_to_scaled_matrix(chunk["embedding"]))
                )


def _with_cliques(indexed_df: DataFrame, crowd: int, min_cosine: float) -> DataFrame:
    """Add ``clique``, a negative id shared by vectors that are guaranteed to match each other.

    In a leaf with more than ``crowd`` vectors, those within half the threshold angle of their
    centroid form a clique. Its edges can then be counted without pairwise comparison, regardless of
    the number of near-duplicates.
    """
    node_leaves = indexed_df.select("node", F.explode("leaves").alias("leaf"))
    hot_leaves = scratch.stage(
        node_leaves.groupBy("leaf").count().filter(F.col("count") > crowd), "crowds"
    )
    largest_leaves = join_lookup(
        node_leaves, hot_leaves, ["leaf"], salt_by="node"
    ).groupBy("node")
    largest_leaves = largest_leaves.agg(
        F.max(F.struct("count", "leaf")).leaf.alias("home")
    )
    assigned_df = indexed_df.join(
        scratch.stage(largest_leaves, "homes"), "node", "left"
    )

    def l2_norm(column: str) -> Column:
        return F.aggregate(column, F.lit(0.0), lambda acc, x: F.hypot(acc, x))

    norms_df = assigned_df.filter("home IS NOT NULL").withColumn(
        "norm", l2_norm("embedding")
    )
    coords = norms_df.select("*", F.posexplode("embedding").alias("axis", "part"))
    coords = (
        coords.groupBy("home", "axis")
        .agg(F.expr("sum(part / norm) AS part"))
        .groupBy("home")
    )
    centroids = coords.agg(
        F.sort_array(F.collect_list(F.struct("axis", "part"))).part.alias("centre")
    )
    products = F.zip_with("embedding", "centre", lambda a, b: a * b)
    dot = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    cosine = F.nanvl(
        F.try_divide(dot, l2_norm("embedding") * l2_norm("centre")), F.lit(0.0)
    )
    is_near_centroid = (
        cosine > math.cos(math.acos(min_cosine) / 2) + _ROUNDING_TOLERANCE
    )
    joined_df = join_lookup(
        assigned_df, scratch.stage(centroids, "centres"), ["home"], "left", "node"
    )
    return joined_df.select(
        *indexed_df.columns, F.when(is_near_centroid, -F.col("home")).alias("clique")
    )


def _build_clique_edges(indexed_df: DataFrame) -> DataFrame:
    """Return an edge from each clique member to the clique's root, with its in-clique degree."""
    members = indexed_df.filter("clique IS NOT NULL").select("clique", "node", "copies")
    totals = members.groupBy("clique").agg(
        F.min("node").alias("b"), F.sum("copies").alias("size")
    )
    joined_df = join_lookup(members, totals, ["clique"], salt_by="node")
    return joined_df.selectExpr("node AS a", "b", "size - copies AS links")


def _link_tile(min_cosine: float, tile: pa.Table) -> Columns:
    """Return each matched vector's local root and its count of edges first found in this tile."""
    vectors = _to_scaled_matrix(tile["embedding"])
    block_diff = pc.subtract(tile["block"], tile["other"]).to_numpy()
    left = np.flatnonzero(block_diff <= 0)
    right = np.flatnonzero(block_diff >= 0)
    norms = np.linalg.norm(vectors, axis=1)
    is_match = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= min_cosine
    )
    if not block_diff.any():
        is_match = np.triu(is_match, 1)

    # Count each pair only in the first leaf it shares, to avoid deduplicating pairs later.
    members_by_leaf: dict[int, tuple[list[int], list[int]]] = defaultdict(
        lambda: ([], [])
    )
    for side, members in enumerate((left, right)):
        matched = np.flatnonzero(is_match.any(axis=1 - side))
        for member, leaves in zip(
            matched, tile["earlier"].take(members[matched]).to_pylist()
        ):
            for leaf in leaves:
                members_by_leaf[leaf][side].append(member)
    for rows, columns in members_by_leaf.values():
        if rows and columns:
            is_match[np.ix_(rows, columns)] = False

    rows, columns = np.nonzero(is_match)
    a = left[rows]
    b = right[columns]
    copies = tile["copies"].to_numpy()
    degrees = np.bincount(a, copies[b], len(tile)) + np.bincount(
        b, copies[a], len(tile)
    )
    nodes = tile["node"].to_numpy()
    matched = degrees > 0
    roots = nodes[find_component_roots(len(tile), a, b)]
    return {
        "a": nodes[matched],
        "b": roots[matched],
        "links": degrees[matched].astype(np.int64),
    }


def _assign_leaves_and_cliques(
    distinct: DataFrame, forest: SpillForest, crowd: int, min_cosine: float
) -> DataFrame:
    """Add the ``leaves`` and ``clique`` columns for each vector."""
    schema = f"{distinct.schema.toDDL()}, leaves array<long>"
    indexed_df = scratch.stage(
        distinct.mapInArrow(partial(_route_to_leaves, forest), schema), "leaves"
    )
    return _with_cliques(indexed_df, crowd, min_cosine)


def _find_leaf_edges(
    indexed_df: DataFrame, block_rows: int, min_cosine: float, copies_at_once: int
) -> DataFrame:
    """Run ``_link_tile`` over all leaves and union the results.

    Each vector is replicated to all of its leaves, and a deep forest has many. The leaves are
    therefore hash-partitioned into batches. Each batch's edges are staged, and its shuffle data
    released, before the next batch starts.
    """
    num_batches = math.ceil(
        (indexed_df.agg(F.avg(F.size("leaves"))).first()[0] or 1) / copies_at_once
    )
    members = indexed_df.select("*", F.posexplode("leaves").alias("place", "bucket"))
    prior_buckets = F.array_compact(
        F.array_append(F.slice("leaves", 1, F.col("place")), F.col("clique"))
    )
    members = members.withColumn("earlier", prior_buckets).drop("leaves", "place")
    compare_tile = partial(_link_tile, min_cosine)

    def compare_batch(batch_id: int) -> DataFrame:
        batch_df = members.filter(
            F.pmod(F.xxhash64("bucket"), F.lit(num_batches)) == batch_id
        )
        return compare_in_tiles(
            batch_df, block_rows, compare_tile, "a long, b long, links long"
        )

    stage = partial(scratch.stage_outcome, indexed_df.sparkSession, "links")
    return reduce(
        DataFrame.union, [stage(partial(compare_batch, i)) for i in range(num_batches)]
    )


@staged
def embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    leaf_size: int = 256,
    spill: float = 0.08,
    seed: int = 0,
    copies_at_once: int = 6,
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``) whose cosine similarity is at least ``min_cosine``.

    Similarity is computed in double precision. A pair exactly at the threshold is found with
    probability ``recall``, a closer pair with higher probability, and identical vectors always.
    Each split routes the fraction ``spill`` of its vectors to both children. Identical vectors are
    indexed once, edges within a clique are counted without comparison, and the rest of an oversized
    leaf is compared exhaustively across many tasks. Each vector is shuffled to about
    ``copies_at_once`` of its leaves at a time, which limits disk usage without affecting results.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows it matches),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it has that
    id). Vectors that are null, all zero, or contain a null or non-finite element match nothing, and
    vectors of different lengths never match. Duplicate rows match each other. A row with a null id
    is matched like any other but is never kept.
    """
    ship_package(vectors.sparkSession)
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (is_finite & F.exists("embedding", lambda x: x != 0)).eqNullSafe(True)
    valid_df = df.filter(is_valid)
    distinct = stage_with_row_ids(
        valid_df.groupBy("embedding").agg(F.count("*").alias("copies")), "vectors"
    )
    distinct = distinct.withColumnRenamed("row_no", "node")

    forest = SpillForest.sized_for(
        distinct.count(), leaf_size, spill, min_cosine, recall, seed
    )
    block_rows = 4 * leaf_size
    build_index = partial(
        _assign_leaves_and_cliques, distinct, forest, block_rows, min_cosine
    )
    indexed_df = scratch.stage_outcome(vectors.sparkSession, "placed", build_index)
    edges = _find_leaf_edges(indexed_df, block_rows, min_cosine, copies_at_once)
    edges = edges.union(scratch.stage(_build_clique_edges(indexed_df), "clique-links"))

    degrees = edges.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    n_links = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    members = scratch.stage(
        valid_df.join(distinct, "embedding").drop("embedding"), "members"
    )
    members = members.join(scratch.stage(degrees, "link-counts"), "node", "left")
    members = members.select("vec_id", "node", n_links)
    clustered_df = with_component_ids(
        members, "vec_id", edges.filter("a != b").select("a", "b")
    )
    invalid_df = df.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    is_canonical = (F.col("vec_id") == F.col("component_id")).eqNullSafe(True)
    return invalid_df.unionByName(clustered_df.drop("node")).withColumn(
        "kept", is_canonical
    )
