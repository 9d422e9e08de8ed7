"""Tests for Hilbert curve sharding."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from keelwatch.llm import queries
from keelwatch.llm.sharding import hilbert_index, place_in_shards, write_shards
from tests.llm.corpus import build_edge_case_documents


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 4), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.indices([2**bits] * dimensions).reshape(dimensions, -1)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_shards_are_balanced_with_contiguous_slots_on_edge_cases(spark, odd_corpus):
    actual = queries.shard_placement(spark, odd_corpus).collect()
    texts = {row[0]: (row[1] or "").encode() for row in build_edge_case_documents()}
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in actual) == expected
    row_counts, shard_sizes = Counter(), Counter()
    for row in sorted(actual, key=lambda row: row.slot):
        assert row.slot == row_counts[row.shard] and 0 <= row.shard < 40
        row_counts[row.shard] += 1
        shard_sizes[row.shard] += row.size
    for shard, size in shard_sizes.items():
        assert size <= shard_sizes.total() / 40 + max(
            row.size for row in actual if row.shard == shard
        )


def test_written_shards_preserve_rows_and_support_pruning_on_each_axis(
    spark, tmp_path, uncoalesced
):
    rng = random.Random(4)
    rows = [
        (n, "x" * (n % 50), rng.random(), rng.expovariate(1), 0) for n in range(4000)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, x double, y double, shard int"
    )
    write_shards(
        docs, place_in_shards(docs, 32, ["x", "y"], "rows"), str(tmp_path / "shards")
    )
    shards = [
        pq.read_table(shard_dir).to_pydict()
        for shard_dir in tmp_path.glob("shards/shard=*")
    ]
    assert sorted(doc_id for shard in shards for doc_id in shard["doc_id"]) == list(
        range(4000)
    )
    assert [shard["slot"] for shard in shards] == [list(range(125))] * 32
    for axis in "xy":
        assert (
            sum(min(shard[axis]) <= 0.3 <= max(shard[axis]) for shard in shards) <= 10
        )


def test_distributes_rows_with_identical_sort_keys_across_shards(
    spark, unkeyed, tmp_path
):
    write_shards(
        unkeyed,
        place_in_shards(unkeyed, 5, ["source"], "rows"),
        str(tmp_path / "shards"),
    )
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted(row.shard for row in written_rows) == list(range(5))
    assert Counter(row[:5] for row in written_rows) == Counter(
        map(tuple, unkeyed.collect())
    )
