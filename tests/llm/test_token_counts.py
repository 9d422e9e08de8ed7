"""Tests for token counts from the compiled transducers against their source tokenizer."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keelwatch.llm import queries, token_counts
from tests.llm.corpus import build_edge_case_documents

FRAGMENTS = [
    *"'stmdrevl \n\t\x1c\x85\u00a0\u3000.-=é²1漢😀",
    "the",
    "ing",
    "  ",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text()


@pytest.fixture(scope="module")
def path():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def agrees(path):
    tokenizer_json = path.read_text("utf-8")
    encode = Tokenizer.from_file(str(path)).encode

    def assert_counts_match(texts, chunk_size):
        actual = token_counts.token_counts(
            tokenizer_json, chunk_size, pa.array(texts, pa.string())
        )
        assert actual.tolist() == [len(encode(text).ids) for text in texts]

    return assert_counts_match


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, max_size=6), st.integers(1, 9))
def test_counts_match_tokenizer_regardless_of_chunk_boundaries(
    agrees, texts, chunk_size
):
    agrees(texts, chunk_size)


@pytest.mark.parametrize("chunk", [7, 64])
def test_counts_periodic_text_when_chunk_states_never_converge(agrees, chunk):
    patterns = ["a", "ab", "-", "=", "0", " ", "\n", "the", "漢字", "'s"]
    agrees(
        [prefix + pattern * 3000 for pattern in patterns for prefix in ("", "x", " ")],
        chunk,
    )


def test_state_cache_eviction_does_not_change_counts(agrees, monkeypatch):
    monkeypatch.setattr(token_counts, "_REMEMBERED_STATES", 5)
    for text in Path(__file__).read_text("utf-8").split("\n\n"):
        agrees([text, "".join(filter(str.isalpha, text))], 64)


def test_counts_match_tokenizer_on_edge_cases(spark, odd_corpus, path):
    encode = Tokenizer.from_file(str(path)).encode
    texts = {row[0]: row[1] or "" for row in build_edge_case_documents()}
    expected_sizes = [
        (doc_id, len(text.encode()), len(encode(text).ids))
        for doc_id, text in texts.items()
    ]
    actual = sorted(map(tuple, queries.token_report(spark, odd_corpus).collect()))
    assert actual == [(*row, row[-1] > 512) for row in expected_sizes]


def test_counts_tokens_in_rows_with_duplicate_or_null_ids(unkeyed, path):
    counts = sorted(
        row.n_tokens for row in token_counts.count_tokens(unkeyed, path).collect()
    )
    assert counts == [0, *[counts[1]] * 4]


def test_rejects_non_byte_level_tokenizer(unkeyed, path):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.count_tokens(unkeyed, path.with_name("word_bpe_49k.json"))
