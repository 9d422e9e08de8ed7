"""Tests for substring deduplication against a brute-force comparison of all windows."""

import random
from collections import Counter

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keelwatch.llm import queries, sql
from keelwatch.llm.substrings import remove_spans, repeated_spans
from keelwatch.llm.suffix_automaton import NO_MATCH, SuffixAutomaton, build_automaton
from keelwatch.session import BROADCAST_BYTES_KEY
from tests.comparing import assert_same_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, build_documents, generate_text, words

LETTERS = st.text("abc", max_size=25)


def spaced(letters):
    return " ".join(letters).encode()


def reference_substring_dedup(texts, window):
    seen_windows = set()
    for doc_words in map(words, texts):
        windows = [
            tuple(doc_words[start : start + window])
            for start in range(len(doc_words) - window + 1)
        ]
        duplicate_starts = [
            start for start, passage in enumerate(windows) if passage in seen_windows
        ]
        duplicate_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        seen_windows.update(windows)
        yield [
            word
            for position, word in enumerate(doc_words)
            if position not in duplicate_positions
        ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(LETTERS, min_size=1, max_size=5),
    st.text("abcd", max_size=25),
    st.integers(1, 5),
)
def test_automaton_finds_longest_matches_and_first_documents(passages, probe, window):
    serialized = build_automaton(list(enumerate(map(spaced, passages)))[::-1], window)
    automaton = SuffixAutomaton(serialized)
    probe_words = spaced(probe).split()
    assert automaton.matching_statistics(probe_words)[0].tolist() == [
        max(
            end - start
            for start in range(end + 1)
            if probe[start:end] in "|".join(passages)
        )
        for end in range(1, len(probe) + 1)
    ]
    assert automaton.first_documents(probe_words, window).tolist() == [
        next(
            (
                doc_id
                for doc_id, text in enumerate(passages)
                if probe[start : start + window] in text
            ),
            NO_MATCH,
        )
        for start in range(len(probe) - window + 1)
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 25])
def test_removes_only_repeated_windows_from_near_duplicates(
    spark, uncoalesced, broadcast_bytes
):
    rng = random.Random(1)
    texts = [
        generate_text(n, 5000 if n == 3 else 90, vocabulary=3 if n % 2 else 500)
        for n in range(8)
    ]
    for n in range(150):
        edited_words = words(rng.choice(texts if n % 2 else texts[:1]))
        edited_words[rng.randrange(len(edited_words))] = f"edit{n % 7}"
        texts.append(" ".join(edited_words))
    rng.shuffle(texts)
    docs = spark.createDataFrame(build_documents(texts), DOCUMENTS_SCHEMA)
    spark.conf.set(BROADCAST_BYTES_KEY, broadcast_bytes)
    try:
        spans = repeated_spans(docs, window=12, shard_words=400)
    finally:
        spark.conf.unset(BROADCAST_BYTES_KEY)
    actual = [words(row.text) for row in sorted(remove_spans(docs, spans).collect())]
    assert actual == list(reference_substring_dedup(texts, 12))
    for row in spans.collect():
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))


def test_query_matches_reference_sql_on_edge_cases(spark, odd_corpus):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{odd_corpus}/documents.parquet").create_view("documents")
        expected = conn.sql(sql.SUBSTRING_DEDUP).to_arrow_table()
    assert sum(expected["n_removed"].to_pylist()) > 800
    assert_same_rows(queries.substring_dedup(spark, odd_corpus), expected)


def test_dedup_requires_50_words_and_preserves_formatting(spark):
    at_threshold = generate_text(1, 50)
    below_threshold = generate_text(1, 49)
    texts = [
        at_threshold,
        f" a\n\nb {at_threshold}  c\td\n",
        f"x {below_threshold} y",
        f"end\n{at_threshold}\n",
        at_threshold,
        None,
    ]
    deduped_df = queries.remove_duplicate_passages(
        spark.createDataFrame(build_documents(texts), DOCUMENTS_SCHEMA)
    )
    expected = [at_threshold, " a\n\nb c\td\n", texts[2], "end", "", None]
    assert [row.text for row in sorted(deduped_df.collect())] == expected


def test_deduplicates_only_against_smaller_doc_ids(unkeyed):
    deduped_rows = queries.remove_duplicate_passages(unkeyed).collect()
    lengths = Counter((row.doc_id, len(words(row.text))) for row in deduped_rows)
    assert lengths == {(1, 60): 2, (2, 0): 1, (None, 60): 1, (None, 0): 1}
