"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from keelwatch import scratch
from keelwatch.llm import queries
from tests.llm.corpus import build_documents, generate_text, words, write_tables


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    passage = generate_text("passage", 60)
    texts = [generate_text(n, 60) for n in range(300)]
    # "Zork" is a synthetic toxic term used for testing.
    texts += [
        f"{generate_text(n, 30)} zork {generate_text(n + 999, 30)} zork"
        for n in range(300, 340)
    ]
    texts += [
        generate_text("long", 3000),
        generate_text("long", 3000) + " edited",
        texts[0].upper(),
    ]
    texts += [f"{generate_text(n, 200)} {passage}" for n in (343, 344)] + [None, ""]
    rows = build_documents(texts, ["a", "b", None])
    labels = [(n, int(n >= 300)) for n in range(335)]
    input_dir = write_tables(tmp_path, [*rows, rows[5], (None,) * 5], labels)

    results = [spark.read.parquet(f"{input_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(scratch.stage(stage(spark, results[-1], input_dir), name))
    assert all(result.schema == results[0].schema for result in results[:-1])
    _, non_toxic, doc_deduped, passage_deduped, mixed, pieces = (
        result.collect() for result in results
    )

    assert {row.doc_id for row in non_toxic} == {*range(300), *range(340, 347), None}
    assert sorted(row.doc_id for row in doc_deduped) == [
        *range(300),
        340,
        343,
        344,
        345,
    ]
    (changed,) = set(passage_deduped) - set(doc_deduped)
    assert changed[:2] == (344, generate_text(344, 200)) and changed.n_chars == len(
        changed.text
    )
    assert set(mixed) <= set(passage_deduped)
    words_per_source = Counter(row.source for row in mixed for _ in words(row.text))
    assert (
        words_per_source["a"] > 2 * words_per_source["b"]
        and words_per_source["a"] > 4 * words_per_source[None]
    )
    packed_doc_counts = Counter(piece.doc_id for piece in pieces if piece.start == 0)
    assert (
        packed_doc_counts == Counter(row.doc_id for row in mixed)
        and max(packed_doc_counts.values()) > 1
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.license_report,
        queries.token_report,
        queries.quality_verdicts,
        queries.shard_placement,
    ],
)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
