"""Tests for sequence packing, using exact round trips to the tokenizer's token IDs."""

import math
import os
import random
import statistics
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keelwatch.llm import encoding, queries
from keelwatch.llm.packing import (
    ID_TYPE,
    assemble_sequences,
    assign_to_sequences,
    pack_documents,
)
from tests.llm.corpus import build_edge_case_documents, generate_text


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_token_ids(name):
    encode = Tokenizer.from_file(tokenizer_path(name)).encode
    return {
        doc_id: encode(text or "", add_special_tokens=False).ids
        for doc_id, text, *_ in build_edge_case_documents()
    }


@given(st.lists(st.integers(1, 64), min_size=1, max_size=60))
def test_assigns_each_token_once_using_fewest_sequences(lengths):
    assigned_tokens = Counter()
    sequence_lengths = Counter()
    for item, start, length, sequence, offset in assign_to_sequences(
        lengths, 64, 1 / 64, 0
    ):
        assert length > 0 and (start, offset) == (
            assigned_tokens[item],
            sequence_lengths[sequence],
        )
        assigned_tokens[item] += length
        sequence_lengths[sequence] += length
    assert assigned_tokens == dict(enumerate(lengths))
    assert max(sequence_lengths.values()) <= 64 and len(sequence_lengths) == math.ceil(
        sum(lengths) / 64
    )


def test_selects_sequence_by_lowest_cost_not_free_capacity():
    pieces = assign_to_sequences([7, 4, 4, 1], 10, 1.0, 0)
    assert [sequence for *_, sequence, _ in pieces] == [0, 1, 1, 1]


def test_balances_costs_better_than_sequential_packing():
    lengths = random.Random(0).choices(range(1, 1500), k=2000)
    balanced_costs = Counter()
    sequential_costs = Counter()
    token_count = 0
    for _, _, length, sequence, _ in assign_to_sequences(
        lengths, 4096, 1 / 4096, 0.002
    ):
        balanced_costs[sequence] += length + length**2 / 4096
    for length in lengths:
        sequential_costs[token_count // 4096] += length**2 / 4096
        token_count += length
    assert (
        statistics.stdev(balanced_costs.values())
        < statistics.stdev(sequential_costs.values()) / 2
    )


def test_packed_pieces_match_token_ids_on_edge_cases(spark, odd_corpus):
    expected_ids = {
        doc_id: [*ids, 2]
        for doc_id, ids in expected_token_ids("word_bpe_49k.json").items()
    }
    pieces = queries.packed_pieces(spark, odd_corpus).collect()
    assigned_tokens = Counter()
    sequence_lengths = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(pieces):
        assert (start, doc_tokens) == (
            assigned_tokens[doc_id],
            len(expected_ids[doc_id]),
        )
        assert checksum == zlib.crc32(
            np.array(expected_ids[doc_id][start : start + length], ID_TYPE)
        )
        assigned_tokens[doc_id] += length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert assigned_tokens == {doc_id: len(ids) for doc_id, ids in expected_ids.items()}
    assert max(sequence_lengths.values()) <= 4096 and len(
        sequence_lengths
    ) == math.ceil(assigned_tokens.total() / 4096)


def test_documents_round_trip_across_multiple_pools(spark, odd_corpus):
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    path = tokenizer_path("byte_bpe_50k.json")
    pieces, repartitioned_pieces = (
        pack_documents(df, path, 7, capacity=512, pool_bytes=50_000)
        for df in (docs, docs.repartition(3))
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(repartitioned_pieces, 512, 9).collect()
    }
    actual = defaultdict(list)
    for piece in sorted(pieces.collect()):
        ids = np.frombuffer(sequences[piece.sequence_id].ids, ID_TYPE)
        actual[piece.doc_id] += ids[piece.offset : piece.offset + piece.length].tolist()
    assert actual == {
        doc_id: [*token_ids, 7]
        for doc_id, token_ids in expected_token_ids("byte_bpe_50k.json").items()
    }
    for _, ids, lengths in sequences.values():
        padding = np.frombuffer(ids, ID_TYPE)[sum(lengths) :].tolist()
        assert padding == [9] * (
            0 if sum(lengths).bit_count() == 1 else 512 - sum(lengths)
        )


@pytest.mark.parametrize("remembered", [10, 10_000])
def test_word_cache_does_not_change_token_ids(monkeypatch, remembered):
    monkeypatch.setattr(encoding, "_REMEMBERED_WORDS", remembered)
    encoder = encoding.Encoder(
        Path(tokenizer_path("word_bpe_49k.json")).read_text("utf-8")
    )
    for seed in range(5):
        texts = pa.array(
            [
                generate_text(seed, 80, vocabulary=100),
                "",
                build_edge_case_documents()[-2][1],
            ]
        )
        for actual, expected in zip(
            encoder.encode_by_word(texts), encoder.encode(texts)
        ):
            assert actual.tolist() == expected.tolist()


def test_packs_duplicate_rows_and_rows_with_null_ids(unkeyed):
    pieces = queries.build_sequence_pieces(unkeyed).collect()
    assert Counter(piece.doc_id for piece in pieces) == {1: 2, 2: 1, None: 2}
