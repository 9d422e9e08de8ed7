"""Tests for weighted source mixing."""

from collections import Counter

import pytest

from keelwatch.llm import queries
from keelwatch.llm.mixing import mix_sources, apply_mix_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    build_documents,
    build_edge_case_documents,
    words,
)


def reference_mixing_targets(sizes, weights):
    """Compute targets by capping sources and redistributing the excess until none exceeds its cap."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_sampled_sizes_approximate_redistributed_targets(
    spark, odd_corpus, uncoalesced
):
    rows = build_edge_case_documents()
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source, _ in rows:
        source_sizes[source] += len(words(text))
    targets = reference_mixing_targets(
        source_sizes, {"B": 5, "b": 2, "hot": 1, "é": 5, None: 2}
    )
    actual_by_id = {
        row.doc_id: row for row in queries.source_mix(spark, odd_corpus).collect()
    }
    assert len(actual_by_id) == len(rows)
    for doc_id, text, _, source, _ in rows:
        row = actual_by_id[doc_id]
        assert (row.size, row.source_size) == (len(words(text)), source_sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert row.taken in [row.size * epochs for epochs in range(4)]
        sampled_sizes[source] += row.taken
    for source, target in targets.items():
        max_doc_size = max(len(words(row[1])) for row in rows if row[3] == source)
        assert abs(sampled_sizes[source] - target) <= max_doc_size
    assert sampled_sizes.total() <= source_sizes.total()


def test_mix_prefixes_are_balanced_regardless_of_partitioning(spark, uncoalesced):
    rows = build_documents([f"word {n}" for n in range(600)], ["a", "b", "unweighted"])
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    weights_df = spark.createDataFrame(
        [("a", 3.0), ("b", 1.0), ("absent", 9.0)], ["source", "weight"]
    )
    plan, repartitioned_plan = (
        sorted(mix_sources(df, weights_df).collect())
        for df in (docs_df, docs_df.repartition(3))
    )
    assert plan == repartitioned_plan
    mix_order = sorted(
        (position, row.source) for row in plan for position in row.positions
    )
    assert [position for position, _ in mix_order] == list(range(0, 1200, 2))
    for end in range(40, 601, 40):
        assert (
            abs([source for _, source in mix_order[:end]].count("a") - 0.75 * end) <= 1
        )
    assert {len(row.positions) for row in plan if row.source == "a"} == {2, 3}
    assert {row.taken for row in plan if row.source == "unweighted"} == {0}


def test_rows_with_duplicate_or_null_ids_are_separate_documents(unkeyed):
    mixed_rows = apply_mix_plan(unkeyed, queries.build_mix_plan(unkeyed)).collect()
    assert Counter(row.document.doc_id for row in mixed_rows) == {1: 2, 2: 1, None: 1}
    assert sorted(row.position for row in mixed_rows) == [0, 60, 120, 180]
