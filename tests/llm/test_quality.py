"""Tests for quality metrics against reference counts, and the label model against ground truth."""

import random
from collections import Counter

from keelwatch.llm import queries
from keelwatch.llm.quality import Rule, judge_quality
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    build_documents,
    build_edge_case_documents,
    generate_text,
    words,
    write_tables,
)


def reference_quality_metrics(text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [
        tuple(doc_words[start : start + 8]) for start in range(len(doc_words) - 7)
    ]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(doc_words) < 20 or 100 * len(repeated_positions) > 30 * len(doc_words)
    return (
        len(doc_words),
        len("".join(doc_words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_on_edge_cases(spark, tmp_path):
    texts = [row[1] for row in build_edge_case_documents()] + [
        generate_text(n, 10 * n, 2) for n in range(12)
    ]
    texts += [
        "a " * 8,
        "a " * 9,
        "#*$%&|<> &&^\\",
        f"{generate_text(1, 8)} x {generate_text(1, 8)} {generate_text(1, 7)}",
    ]
    input_dir = write_tables(tmp_path, build_documents(texts))
    actual = sorted(queries.quality_verdicts(spark, input_dir).collect())
    assert [row[1:7] for row in actual] == [
        reference_quality_metrics(text) for text in texts
    ]
    assert all(row.kept for row in actual[:24])
    assert not any(row.kept for row in actual if row.base_failed)


def test_label_model_weights_accurate_rules_above_noisy_rules(spark):
    # Each rule reads its vote from one bit of doc_id, which is correct with the probability below.
    accuracies = [0.97, 0.95, 0.9, 0.6, 0.6, 0.55, 0.55]
    rng, rows, true_labels = random.Random(3), [], {}
    for n in range(3000):
        is_good = rng.random() < 0.7
        votes = sum(
            (is_good == (rng.random() < accuracy)) << bit
            for bit, accuracy in enumerate(accuracies)
        )
        true_labels[n << 8 | votes] = is_good
        rows.append((n << 8 | votes, "word", None, None, None))
    rules = [
        Rule(f"bit_{bit}", f"bit_get(doc_id, {bit}) = 0", "true") for bit in range(7)
    ]
    scored_rows = judge_quality(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), rules
    ).collect()
    model_errors = sum(
        (row.quality >= 0.5) != true_labels[row.doc_id] for row in scored_rows
    )
    majority_vote_errors = sum(
        (sum(row.votes) > 0) != true_labels[row.doc_id] for row in scored_rows
    )
    assert model_errors < 0.02 * len(rows) and model_errors < majority_vote_errors / 3


def test_predictions_match_held_out_labels(spark, fleet):
    predictions_df = (
        queries.quality_verdicts(spark, fleet).filter("NOT base_failed").drop("quality")
    )
    rows = predictions_df.join(
        spark.read.parquet(f"{fleet}/labels.parquet"), "doc_id"
    ).collect()
    for label, min_recall in ((1, 0.99), (0, 0.9)):
        matches = [row.kept == label for row in rows if row.quality == label]
        assert sum(matches) >= min_recall * len(matches)


def test_scores_rows_with_duplicate_or_null_ids(unkeyed):
    assert sorted(round(row.quality) for row in judge_quality(unkeyed).collect()) == [
        0,
        1,
        1,
        1,
        1,
    ]
