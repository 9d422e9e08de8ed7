"""Tests for toxic segment search against brute force, and the toxicity model on held-out labels."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keelwatch.llm import queries
from keelwatch.llm.segments import find_maximal_segments
from keelwatch.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    build_documents,
    build_edge_case_documents,
    generate_text,
)


def reference_max_scoring_spans(scores, start, end):
    spans = [(lo, hi) for lo in range(start, end) for hi in range(lo + 1, end + 1)]
    scored_spans = [(sum(scores[lo:hi]), lo - hi, lo, hi) for lo, hi in spans]
    score, _, lo, hi = max(scored_spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    return [
        *reference_max_scoring_spans(scores, start, lo),
        (lo, hi, score),
        *reference_max_scoring_spans(scores, hi, end),
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(-6, 6), max_size=22))
def test_finds_all_maximal_segments(scores):
    assert find_maximal_segments(
        np.array(scores, float)
    ) == reference_max_scoring_spans(scores, 0, len(scores))


@pytest.fixture(scope="module")
def model(spark):
    # "Zork" and its variants are synthetic toxic terms used for testing.
    toxic_texts = [
        f"{generate_text(n, 40)} Zork{n % 9}! {generate_text(-n, 9)} zork{n % 7}"
        for n in range(1, 61)
    ]
    near_duplicates = [
        f"{generate_text('copied', 900)} harmless zork1 zork2 edit{n}"
        for n in range(80)
    ]
    texts = [
        *toxic_texts,
        *near_duplicates,
        *(generate_text(n, 50) for n in range(100, 700)),
        None,
    ]
    labels = [(n, int(n < 140)) for n in range(len(texts))] + [
        (0, 0),
        (None, 1),
        (200, None),
    ]
    docs = spark.createDataFrame(build_documents(texts), DOCUMENTS_SCHEMA)
    return fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_locates_each_toxic_passage_in_long_document(spark, model):
    text = f"{generate_text(1, 30_000)} ZORK1 you,zork2 zorkish zork3 {generate_text(2, 9000)} {'zork4 ' * 6}"
    (row,) = score_toxicity(
        spark.createDataFrame(build_documents([text]), DOCUMENTS_SCHEMA), model
    ).collect()
    assert [(p.start, p.end) for p in row.passages] == [
        (30_000, 30_004),
        (39_004, 39_010),
    ]
    assert row.score > 0.9


def test_benign_words_from_toxic_near_duplicates_score_low(spark, model):
    docs = spark.createDataFrame(
        build_documents(["harmless " * 5, generate_text("copied", 900)]),
        DOCUMENTS_SCHEMA,
    )
    assert all(row.score < 0.1 for row in score_toxicity(docs, model).collect())


def test_duplicate_training_rows_do_not_bias_model(spark):
    # "Zork" is a synthetic toxic term used for testing.
    texts = [f"{generate_text(n, 50)} {'zork zork' * (n < 40)}" for n in range(400)]
    labels = spark.createDataFrame(
        [(n, int(n < 40)) for n in range(400)], "doc_id long, toxic int"
    )
    rows = build_documents(texts)
    model = fit_toxicity(
        spark.createDataFrame(rows + rows[:1] * 200, DOCUMENTS_SCHEMA), labels
    )
    eval_docs = spark.createDataFrame(
        build_documents([generate_text(0, 50), texts[0]]), DOCUMENTS_SCHEMA
    )
    non_toxic, toxic = score_toxicity(eval_docs, model).sort("doc_id").collect()
    assert non_toxic.score < 0.1 and not non_toxic.passages
    assert toxic.score > 0.5 and [(p.start, p.end) for p in toxic.passages] == [
        (50, 52)
    ]


def test_edge_case_documents_all_score_low(spark, model, odd_corpus, unkeyed):
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet").unionByName(
        unkeyed, True
    )
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert len(scores) == docs.count() and all(0 <= score < 0.1 for score in scores)


def test_predicts_non_toxic_without_labels(spark, odd_corpus):
    actual = queries.toxicity_scores(spark, odd_corpus).collect()
    assert [(row.score, row.predicted) for row in actual] == [(0, 0)] * len(
        build_edge_case_documents()
    )


def test_held_out_precision_and_recall_exceed_90_percent(spark, large_fleet):
    scored_df = queries.toxicity_scores(spark, large_fleet).filter("held_out")
    rows = scored_df.join(
        spark.read.parquet(f"{large_fleet}/labels.parquet"), "doc_id"
    ).collect()
    true_positives = sum(row.predicted & row.toxic for row in rows)
    assert true_positives > 0.9 * sum(row.toxic for row in rows)
    assert true_positives > 0.9 * sum(row.predicted for row in rows)
