"""Tests for skewed corpora, where a large share of rows have the same ID or a null ID."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from keelwatch.llm import queries
from keelwatch.llm.mixing import apply_mix_plan
from keelwatch.llm.packing import pack_documents
from keelwatch.llm.simhash import deduplicate_by_group
from keelwatch.llm.tables import (
    ROWS_PER_SALT,
    join_decisions,
    find_skewed_keys,
    salt_skewed_keys,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text, tokenizer_path, words

REPEATED_TEXT = generate_text("repeated", 60)
REPEAT_COUNT = 10 * ROWS_PER_SALT


@pytest.fixture
def crowd(spark):
    """Build a skewed corpus: many copies of one text under IDs 5 and null, plus other texts under 5."""
    docs = [(5, REPEATED_TEXT), (None, REPEATED_TEXT)] * REPEAT_COUNT + [
        (9, f"{REPEATED_TEXT} and more")
    ]
    docs += [(5, generate_text(f"other {n}", 55)) for n in range(99)]
    docs += [(n, generate_text(n, 55)) for n in range(10, 99)]
    return spark.createDataFrame(
        [(*doc, "en", "a", 0) for doc in docs], DOCUMENTS_SCHEMA
    )


def test_salting_caps_rows_per_key_and_preserves_all_rows(
    spark, uncoalesced, as_if_huge
):
    ids = (
        [1] * (2 * ROWS_PER_SALT + 3)
        + [None] * (ROWS_PER_SALT + 1)
        + [2] * ROWS_PER_SALT
        + [3]
    )
    df = spark.createDataFrame([(n,) for n in ids], "id long").select(
        F.struct("id").alias("key")
    )
    bucket_sizes = Counter(
        tuple(row.key) for row in salt_skewed_keys(df, find_skewed_keys(df)).collect()
    )
    full_buckets = dict.fromkeys([(1, 0), (1, 1), (None, 0), (2, 0)], ROWS_PER_SALT)
    assert bucket_sizes == full_buckets | {(1, 2): 3, (None, 1): 1, (3, 0): 1}


def test_join_decisions_shuffles_documents_once(spark, odd_corpus, as_if_huge):
    docs_df = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    joined_df = join_decisions(
        docs_df, docs_df.select("doc_id"), {"doc_id": F.col("doc_id")}
    )
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    )


def test_mixing_assigns_each_duplicate_a_unique_position(crowd):
    mixed_rows = (
        apply_mix_plan(crowd, queries.build_mix_plan(crowd)).sort("position").collect()
    )
    assert Counter(row.document for row in mixed_rows) == Counter(crowd.collect())
    end_positions = [row.position + len(words(row.document.text)) for row in mixed_rows]
    assert [row.position for row in mixed_rows] == [0, *end_positions[:-1]]


def test_packing_spreads_duplicates_across_pools_regardless_of_partitioning(crowd):
    tokenizer = tokenizer_path("word_bpe_49k.json")
    segments, repartitioned_segments = (
        pack_documents(
            docs_df, tokenizer, end_id=2, by_word=True, pool_bytes=80_000
        ).collect()
        for docs_df in (crowd.coalesce(1), crowd.repartition(2))
    )
    assert Counter(segments) == Counter(repartitioned_segments)
    first_segment_counts = Counter(
        segment.doc_id for segment in segments if segment.start == 0
    )
    assert first_segment_counts == Counter(row.doc_id for row in crowd.collect())
    pool_sizes = Counter(segment.sequence_id >> 32 for segment in segments)
    assert max(pool_sizes.values()) < REPEAT_COUNT / 2


def test_passage_is_kept_in_duplicate_rows_and_removed_from_later_documents(crowd):
    expected = Counter(
        (r.doc_id, "and more" if r.doc_id == 9 else r.text) for r in crowd.collect()
    )
    assert (
        Counter(
            (r.doc_id, r.text)
            for r in queries.remove_duplicate_passages(crowd).collect()
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group_with_skewed_ids(crowd, as_if_huge):
    deduped_rows = deduplicate_by_group(
        crowd, queries.find_near_duplicate_groups(crowd)
    ).collect()
    assert [row.doc_id for row in deduped_rows if row.text == REPEATED_TEXT] == [5]
    assert sum(row.doc_id == 5 for row in deduped_rows) == 100
