"""Tests for SimHash groups, embedding groups and connected components against all-pairs comparison."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from keelwatch.llm import embeddings, queries
from keelwatch.llm.components import with_component_ids
from keelwatch.llm.embeddings import SpillForest, embedding_duplicates
from keelwatch.llm.golay import compute_fuzzy_keys
from keelwatch.llm.simhash import deduplicate_by_group, build_fingerprint_edges
from tests.llm.corpus import (
    build_edge_case_documents,
    reference_connected_components,
    words,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>, node string"


def reference_simhash(text):
    tokens = words((text or "").encode().lower().decode())
    shingles = [tokens[i : i + 4] for i in range(max(len(tokens) - 3, bool(tokens)))]
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), seed=42) for s in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def test_long_chains_and_large_stars_are_connected_across_partitions(
    spark, uncoalesced
):
    edges = [*pairwise(range(-500, 500)), *((5000, n) for n in range(1000, 3000))]
    nodes_df = spark.range(-500, 5001).selectExpr("id", "id AS node")
    result_df = with_component_ids(
        nodes_df, "id", spark.createDataFrame(edges, "a long, b long")
    )
    expected = reference_connected_components(range(-500, 5001), edges)
    assert {row.id: row.component_id for row in result_df.collect()} == expected


@settings(max_examples=1000, deadline=None)
@given(st.integers(0, 2**64 - 1), st.sets(st.integers(0, 63), min_size=2, max_size=4))
def test_fingerprints_within_four_bits_share_a_key(fingerprint, flipped_bits):
    pair = np.array(
        [fingerprint, fingerprint ^ sum(1 << bit for bit in flipped_bits)], np.uint64
    )
    row_indices, keys = compute_fuzzy_keys(pair.view(np.int64))
    assert set(keys[row_indices == 0]) & set(keys[row_indices == 1])


def test_fingerprint_edges_preserve_connectivity_with_skewed_keys(spark):
    rng = random.Random(2)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for n in range(500):
        flipped_bits = rng.sample(range(64), rng.randint(2, 6))
        fingerprints.append(
            rng.choice(fingerprints if n % 2 else fingerprints[:1])
            ^ sum(1 << b for b in flipped_bits)
        )
    nodes = np.unique(np.array(fingerprints, np.uint64).view(np.int64)).tolist()
    similar_pairs = [
        (a, b) for a, b in combinations(nodes, 2) if ((a ^ b) % 2**64).bit_count() <= 4
    ]
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node long")
    edges = build_fingerprint_edges(nodes_df, 4, block_rows=100).collect()
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, similar_pairs)
    with pytest.raises(ValueError, match="up to 4"):
        build_fingerprint_edges(nodes_df, 5)


def test_simhash_groups_match_reference_on_edge_cases(spark, odd_corpus):
    fingerprints = {
        row[0]: reference_simhash(row[1]) for row in build_edge_case_documents()
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    groups = reference_connected_components(fingerprints, similar_pairs)
    actual = sorted(map(tuple, queries.simhash_groups(spark, odd_corpus).collect()))
    assert len(similar_pairs) >= 6 and actual == [
        (n, f"{fingerprints[n]:016x}", groups[n]) for n in fingerprints
    ]


def test_deduplication_keeps_one_row_per_group_with_duplicate_rows(unkeyed):
    deduped_rows = deduplicate_by_group(
        unkeyed, queries.find_near_duplicate_groups(unkeyed)
    ).collect()
    assert Counter((row.doc_id, row.source) for row in deduped_rows) == {
        (1, "a"): 1,
        (None, None): 1,
    }


def test_deep_forest_meets_recall_at_similarity_threshold():
    rng = np.random.default_rng(0)
    bases = np.linalg.qr(rng.standard_normal((2000, 64, 2)))[0]
    a = bases[:, :, 0]
    b = bases @ [0.9, math.sqrt(1 - 0.81)]
    forest = SpillForest.sized_for(10**7, 256, 0.08, 0.9, 0.99, seed=0)
    pairs = zip(forest.leaves(a).to_pylist(), forest.leaves(b).to_pylist())
    assert np.mean([not set(left).isdisjoint(right) for left, right in pairs]) > 0.975


def test_edges_are_counted_once_across_trees_and_oversized_leaves(spark):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((60, 24))
    points = centroids[np.r_[[0] * 130, 0:60, 0:60, 0:60]] + 0.3 * rng.standard_normal(
        (310, 24)
    )
    points = np.vstack([points, points[[0] * 40], points[200:205] * 3])
    points = np.vstack(
        [points, centroids[[0, 1] * 150] + 0.1 * rng.standard_normal((300, 24))]
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    groups = reference_connected_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    rows = [(n, point, "extra") for n, point in enumerate(points.tolist())]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    result_df = embedding_duplicates(vectors_df, recall=1 - 1e-7, leaf_size=16)
    expected = [
        (n, adjacency[n].sum() - 1, group_id, n == group_id)
        for n, group_id in groups.items()
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_dense_cluster_edges_are_counted_without_all_pairs_comparison(
    spark, monkeypatch
):
    comparison_count = spark.sparkContext.accumulator(0)

    def count_comparisons(min_cosine, tile, original_fn=embeddings._link_tile):
        block_diff = tile["block"].to_numpy() - tile["other"].to_numpy()
        comparison_count.add(int((block_diff <= 0).sum() * (block_diff >= 0).sum()))
        return original_fn(min_cosine, tile)

    monkeypatch.setattr(embeddings, "_link_tile", count_comparisons)
    noise_expr = "transform(sequence(1, 32), axis -> hash(id, axis) / 2e9)"
    vector_expr = f"transform({noise_expr}, part -> if(id < 20000, 1 + part / 10, part)) AS embedding"
    result_df = embedding_duplicates(
        spark.range(21_000).selectExpr("id AS vec_id", vector_expr)
    )
    assert Counter((row.n_links, row.kept) for row in result_df.collect()) == {
        (19_999, True): 1,
        (19_999, False): 19_999,
        (0, True): 1000,
    }
    assert 0 < comparison_count.value < 20_000**2 / 20


def test_invalid_vectors_have_no_edges_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0, 0.0, 0.0]),
        (21, [9.0, 3.0, 3.0, 1.0]),
        (22, [1e300, 0.0]),
        (22, [1e300, 0.0]),
        (None, [1e-300, 0.0]),
    ]
    rows = [
        (n, vector, "extra") for n, vector in [*enumerate(invalid_vectors), *valid_rows]
    ]
    actual = embedding_duplicates(spark.createDataFrame(rows, VECTORS_SCHEMA)).collect()
    expected = [(n, 0, n, True) for n in range(12)] + [
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    expected += [(22, 2, 22, True), (22, 2, 22, True), (None, 2, 22, False)]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_embedding_duplicates_returns_no_rows_for_empty_input(spark):
    assert (
        embedding_duplicates(spark.createDataFrame([], VECTORS_SCHEMA)).collect() == []
    )
