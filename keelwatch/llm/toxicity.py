"""Detect toxic passages as maximal scoring segments of word log-odds learnt from labels."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from keelwatch import scratch
from keelwatch.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from keelwatch.llm.segments import (
    MAX_E_VALUE,
    ExtremeValueLaw,
    Segment,
    find_maximal_segments,
)
from keelwatch.llm.tables import stage_with_row_ids
from keelwatch.llm.tasks import Columns, map_text_batches, make_text_udf
from keelwatch.llm.words import split_words, sanitized_text
from keelwatch.operators.relational import first_per_key, named, with_matched_values

# Tokens are also aggregated by prefix, to catch unseen forms of a toxic stem.
_STEM_LENGTHS = range(3, 8)
# Minimum log-odds and z-score for a token or stem to be classified as toxic.
_MIN_LOG_ODDS = 1.0
_MIN_Z = 4.0
_NUM_FOLDS = 5

_PREDICTION_SCHEMA = (
    "struct<score: double, evidence: double,"
    " passages: array<struct<start: long, end: long, log_odds: double, e_value: double>>>"
)


def _tokenize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words' lowercase alphanumeric tokens and each token's parent word index."""
    token_lists = pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+")
    non_empty = pc.binary_length(token_lists.values).to_numpy() > 0
    tokens = token_lists.values.filter(non_empty).cast(pa.string())
    return tokens, pc.list_parent_indices(token_lists).to_numpy()[non_empty]


def _lookup_log_odds(
    keys: pa.Array, lookup: pa.Table, default: np.ndarray | float
) -> np.ndarray:
    indices = pc.index_in(keys, lookup["feature"]).fill_null(-1).to_numpy()
    return np.where(indices >= 0, np.append(lookup["log_odds"], 0.0)[indices], default)


def _max_stem_log_odds(tokens: pa.Array, stems: pa.Table, default: float) -> np.ndarray:
    prefixes = (pc.utf8_slice_codeunits(tokens, 0, length) for length in _STEM_LENGTHS)
    return np.max(
        [_lookup_log_odds(prefix, stems, default) for prefix in prefixes], axis=0
    )


@dataclass(frozen=True)
class Lexicon:
    """Token log-odds lookup that falls back to toxic stems, then to a negative background score."""

    tokens: pa.Table
    stems: pa.Table
    background: float

    @classmethod
    def from_counts(cls, tokens: pa.Table, stems: pa.Table, stem_prior: float) -> Self:
        """Build a lexicon. A token scoring below its top stem gets a Dirichlet prior centred on it."""
        columns = ("bad", "good", "all_bad", "share", "log_odds")
        n_toxic, n_benign, total_toxic, base_rate, token_log_odds = (
            tokens[name].to_numpy() for name in columns
        )
        base_log_odds = np.log(base_rate / (1 - base_rate))
        stem_log_odds = _max_stem_log_odds(tokens["feature"], stems, 0.0)
        pseudo_toxic = stem_prior * _logistic(base_log_odds + stem_log_odds)
        smoothed = (
            np.log((n_toxic + pseudo_toxic) / (n_benign + stem_prior - pseudo_toxic))
            - base_log_odds
        )
        log_odds = np.where(stem_log_odds > token_log_odds, smoothed, token_log_odds)
        is_toxic = log_odds >= _MIN_LOG_ODDS
        # In toxic texts, the frequency of other words is reduced by the fraction of toxic words.
        background = math.log1p(
            -(n_toxic[is_toxic].sum() + 1) / (total_toxic.max(initial=0) + 2)
        )
        log_odds = np.where(is_toxic, log_odds, background)
        scored = pa.table({"feature": tokens["feature"], "log_odds": log_odds})
        return cls(scored, stems.select(["feature", "log_odds"]), background)

    def segments(self, texts: pa.Array) -> Iterator[tuple[list[Segment], int]]:
        """Yield each text's maximal segments and word count. Words take their highest token score."""
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        tokens, token_word_ids = _tokenize_words(encoded.dictionary)
        fallback = _max_stem_log_odds(tokens, self.stems, self.background)
        vocab_scores = np.full(len(encoded.dictionary), self.background)
        np.maximum.at(
            vocab_scores,
            token_word_ids,
            _lookup_log_odds(tokens, self.tokens, fallback),
        )
        scores = vocab_scores[encoded.indices.to_numpy()]
        for start, end in pairwise(offsets.tolist()):
            yield find_maximal_segments(scores[start:end]), end - start


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its segment scores, and calibration coefficients."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    intercept: float
    slope: float

    def verdict(self, spark: SparkSession) -> Column:
        """Return a struct of ``score``, ``evidence`` and ``passages`` for the ``text`` column.

        The score is the probability of a toxic label; a text with no words gets the minimum score.
        Each significant passage spans words ``start`` up to ``end``. Its ``e_value`` is the expected
        number of passages scoring at least as high in a benign text of the same length.
        """

        def predict(segments: list[Segment], n_words: int) -> tuple:
            evidence = self.law.evidence(
                [segment.score for segment in segments], n_words
            )
            score = _logistic(self.intercept + self.slope * math.sqrt(evidence))
            passages = [
                (*s, math.exp(-self.law.surprise(s.score, n_words))) for s in segments
            ]
            return (
                score,
                evidence,
                [passage for passage in passages if passage[-1] < MAX_E_VALUE],
            )

        def predict_batch(texts: pa.Array) -> list[tuple]:
            return [predict(*result) for result in self.lexicon.segments(texts)]

        return make_text_udf(spark, predict_batch, _PREDICTION_SCHEMA)(sanitized_text())


def _logistic(log_odds: np.ndarray | float) -> np.ndarray | float:
    return np.exp(-np.logaddexp(0.0, -log_odds))


def _compute_minhashes(texts: pa.Array) -> list[int]:
    """Compute a MinHash of each text's word trigrams. Near-duplicates are likely to share it."""

    def minhash(words: list[bytes]) -> int:
        trigrams = map(
            b" ".join, zip(words, words[1:], words[2:]) if words[2:] else [words]
        )
        return min(map(xxh3_64_intdigest, trigrams)) >> 1

    return [minhash(text.encode().split()) for text in texts.to_pylist()]


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled texts, deduplicated by id, then by MinHash and label.

    Without deduplication, every word in a frequently duplicated toxic text would appear toxic.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND CAST(toxic AS LONG) IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("long")).alias("toxic")
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    minhash = make_text_udf(docs.sparkSession, _compute_minhashes, "long")("text")
    hash_columns = {"family": minhash, "text_hash": F.xxhash64("text")}
    texts = stage_with_row_ids(
        texts.withColumn("text", sanitized_text()).withColumns(hash_columns), "examples"
    )
    deduped = first_per_key(texts.drop("text"), ["doc_id"], "text_hash", "row_no")
    deduped = first_per_key(deduped, ["family", "toxic"], "doc_id")
    fold = F.pmod(F.xxhash64("family"), F.lit(_NUM_FOLDS)).alias("fold")
    return texts.join(F.broadcast(deduped.select("row_no")), "row_no").select(
        "text", "toxic", fold
    )


def _count_tokens(batch: pa.RecordBatch) -> Columns:
    """Compute each token's document frequency by fold and label."""
    words, offsets = split_words(batch["text"])
    encoded = words.dictionary_encode()
    tokens, token_word_ids = _tokenize_words(encoded.dictionary)
    tokens = tokens.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    tokens_per_word = np.bincount(token_word_ids, minlength=len(encoded.dictionary))
    token_ids = tokens.indices.to_numpy()[
        concat_ranges(
            lengths_to_offsets(tokens_per_word)[word_ids], tokens_per_word[word_ids]
        )
    ]
    pairs = np.sort(
        np.repeat(parent_indices(np.diff(offsets)), tokens_per_word[word_ids]) << 32
        | token_ids
    )
    text_ids, token_ids = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)
    group_ids = (batch["fold"].to_numpy() * 2 + batch["toxic"].to_numpy())[text_ids]
    doc_freqs = np.bincount(
        token_ids * 2 * _NUM_FOLDS + group_ids,
        minlength=len(tokens.dictionary) * 2 * _NUM_FOLDS,
    )
    token, fold, toxic = np.nonzero(doc_freqs.reshape(-1, _NUM_FOLDS, 2))
    feature = tokens.dictionary.take(token)
    return {
        "feature": feature,
        "fold": fold,
        "toxic": toxic,
        "uses": doc_freqs[doc_freqs > 0],
    }


def _score_features(counts: DataFrame, totals: Row, prior: float) -> DataFrame:
    """Return one row per feature and held-out fold, with ``log_odds`` set to 0 unless toxic."""

    def out_of_fold_sql(fold: int) -> str:
        n_toxic = totals[f"bad_{fold}"] or 0
        n_benign = totals[f"good_{fold}"] or 0
        totals_sql = f"{n_toxic}L AS all_bad, {(n_toxic + 1) / (n_toxic + n_benign + 2)}D AS share"
        return f"struct({fold} AS fold, bad_{fold} AS bad, good_{fold} AS good, {totals_sql})"

    folds_sql = (
        f"inline(array({', '.join(map(out_of_fold_sql, range(_NUM_FOLDS + 1)))}))"
    )
    log_odds = F.expr(
        f"log1p(bad / share / {prior}) - log1p(good / (1 - share) / {prior})"
    )
    z = F.expr(
        "try_divide(bad - (bad + good) * share, sqrt((bad + good) * share * (1 - share)))"
    )
    score = F.when((z >= _MIN_Z) & (log_odds >= _MIN_LOG_ODDS), log_odds).otherwise(0.0)
    return (
        counts.selectExpr("feature", folds_sql)
        .filter("bad + good > 0")
        .withColumn("log_odds", score)
    )


def _learn_lexicons(
    examples: DataFrame, prior: float, stem_prior: float, max_features: int
) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by a final lexicon on all examples."""

    def select_top_features(scored: DataFrame) -> DataFrame:
        order = F.desc("log_odds"), F.expr("bad + good").desc(), "feature"
        rank = F.row_number().over(Window.partitionBy("fold").orderBy(*order))
        return scored.withColumn("rank", rank).filter(F.col("rank") <= max_features)

    doc_freqs = map_text_batches(
        examples, _count_tokens, "feature string, fold long, toxic long, uses long"
    )
    counts = {
        f"{name}_{fold}": F.expr(
            f"sum(IF(toxic = {label} AND fold != {fold}, uses, 0))"
        )
        for fold in range(_NUM_FOLDS + 1)
        for label, name in enumerate(("good", "bad"))
    }
    tokens = scratch.stage(
        doc_freqs.groupBy("feature").agg(*named(counts)), "token-counts"
    )
    sums = named({name: F.sum(name) for name in counts})
    totals = tokens.agg(*sums).first()

    prefixes = F.array(*(F.left("feature", F.lit(length)) for length in _STEM_LENGTHS))
    stems = tokens.withColumn("feature", F.explode(F.array_distinct(prefixes))).groupBy(
        "feature"
    )
    stems = _score_features(stems.agg(*sums), totals, prior).filter("log_odds > 0")
    stems = scratch.stage(select_top_features(stems), "toxic-stems")
    tokens = with_matched_values(
        _score_features(tokens, totals, prior), prefixes, stems.select("feature")
    )
    tables = (
        select_top_features(
            tokens.filter("log_odds > 0 OR size(listed) > 0").drop("listed")
        ),
        stems,
    )
    tables = [df.toArrow() for df in tables]
    return [
        Lexicon.from_counts(
            *(table.filter(pc.field("fold") == fold) for table in tables), stem_prior
        )
        for fold in range(_NUM_FOLDS + 1)
    ]


def _out_of_fold_segments(examples: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    def score_batch(batch: pa.RecordBatch) -> Columns:
        result: dict[str, list] = {"toxic": [], "words": [], "scores": []}
        for fold in range(_NUM_FOLDS):
            held_out = batch.filter(pc.equal(batch["fold"], fold))
            result["toxic"] += held_out["toxic"].to_pylist()
            for segments, n_words in lexicons[fold].segments(held_out["text"]):
                result["words"].append(n_words)
                result["scores"].append([segment.score for segment in segments])
        return result

    schema = "toxic long, words long, scores array<double>"
    return scratch.stage(map_text_batches(examples, score_batch, schema), "segments")


def _fit_calibration(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit an L2-regularised logistic regression on sqrt(evidence); return intercept and slope."""
    n_toxic = labels.sum()
    n_benign = len(labels) - labels.sum()
    if not n_toxic:
        return -math.inf, 0.0
    features = np.column_stack([np.ones(len(labels)), np.sqrt(evidence)])
    ridge = np.diag([0.01, 1.0])
    weights, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-6:
        probs = _logistic(features @ weights)
        gradient = features.T @ (probs - labels) + ridge @ weights
        step = np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features + ridge, gradient
        )
        weights -= step / (1 + math.sqrt(gradient @ step))
    if weights[1] <= 0:
        return math.log(n_toxic / (n_benign + 1)), 0.0
    return float(weights[0]), float(weights[1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_features: int = 100_000,
    prior: float = 20.0,
    stem_prior: float = 4.0,
) -> ToxicityModel:
    """Fit a toxicity model on the texts labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Up to ``max_examples`` labelled ids are sampled by hash. The lexicon keeps up to ``max_features``
    tokens and as many stems, ranked by toxicity. A Dirichlet prior adds ``prior`` pseudo-counts to
    each feature, split by the overall label distribution of token counts; a token with a toxic stem
    gets ``stem_prior`` pseudo-counts split by the stem's distribution. The extreme-value distribution
    and the probability calibration are fitted on out-of-fold segments. Null ids and labels are
    ignored, conflicting labels resolve to toxic, and all scores are 0 if no example is toxic.
    Rows with the same id are deduplicated by keeping the text with the smallest hash.
    """
    spark = docs.sparkSession
    with scratch.scope(spark):
        examples = _sample_training_examples(docs, labels, max_examples)
        lexicons = _learn_lexicons(examples, prior, stem_prior, max_features)
        oof_segments = _out_of_fold_segments(examples, lexicons)
        # Cast to decimal so the sum is deterministic regardless of row order.
        row_total = F.expr(
            "CAST(aggregate(scores, 0D, (sum, score) -> sum + score) AS DECIMAL(20, 6))"
        )
        benign_stats = oof_segments.filter("toxic = 0").agg(
            F.sum(F.size("scores")), F.sum(row_total), F.sum("words")
        )
        n_segments, total_score, n_words = (
            value or 0 for value in benign_stats.first()
        )
        null_distribution = ExtremeValueLaw.fit(
            n_segments, float(total_score), n_words, _MIN_LOG_ODDS
        )

        @F.arrow_udf("double")
        def compute_evidence(scores: pa.Array, lengths: pa.Array) -> pa.Array:
            return pa.array(
                map(
                    null_distribution.evidence, scores.to_pylist(), lengths.to_pylist()
                ),
                "double",
            )

        scored = oof_segments.select(
            compute_evidence("scores", "words").alias("evidence"), "toxic"
        ).toArrow()
    scored = scored.sort_by([("evidence", "ascending"), ("toxic", "ascending")])
    calibration = _fit_calibration(
        scored["evidence"].to_numpy(), scored["toxic"].to_numpy()
    )
    return ToxicityModel(lexicons[-1], null_distribution, *calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the prediction fields for each row, keeping null and duplicate ids."""
    predictions = docs.select(
        "doc_id", model.verdict(docs.sparkSession).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")
