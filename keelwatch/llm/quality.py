"""Score text quality with weak supervision over heuristic rules, using only DataFrame functions."""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch import scratch
from keelwatch.llm.tables import staged
from keelwatch.llm.words import WORD_PATTERN, sanitized_text, extract_words
from keelwatch.operators.relational import named

_REPEAT_WINDOW = 8
# Pseudocounts: each accuracy starts with this many correct votes and one incorrect vote. This
# regularizes rules that rarely vote and identifies which of the two latent classes is "good".
_PRIOR_CORRECT_VOTES = {"good": 20, "bad": 1}


class Rule(NamedTuple):
    """A labeling rule that votes -1 if ``bad`` holds, else 1 if ``good`` holds, else 0 (abstain).

    Both are SQL predicates on the columns returned by ``compute_text_metrics``.
    """

    name: str
    bad: str
    good: str


RULES = (
    Rule("length", "n_words < 20", "n_words >= 50"),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 2.5 * n_words AND 14 * n_words",
        "word_chars BETWEEN 3 * n_words AND 10 * n_words",
    ),
    Rule("symbols", "n_symbols > 0.2 * n_words", "n_symbols < 0.05 * n_words"),
    Rule(
        "letters",
        "n_non_letters > 0.25 * word_chars",
        "n_non_letters < 0.1 * word_chars",
    ),
    Rule(
        "real_words",
        "n_letterless_words > 0.3 * n_words",
        "n_letterless_words < 0.1 * n_words",
    ),
    Rule("ornaments", "n_ornaments > 0.25 * n_words", "n_ornaments < 0.05 * n_words"),
    Rule("capitals", "n_capitals > 0.4 * word_chars", "n_capitals < 0.1 * word_chars"),
    Rule(
        "sentences",
        "n_stops > 0.6 * n_words OR n_words > 200 * (n_stops + 1)",
        "n_stops BETWEEN 0.02 * n_words AND 0.25 * n_words",
    ),
    Rule(
        "repeated_lines", "n_dup_lines > 0.5 * n_lines", "n_dup_lines < 0.2 * n_lines"
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.3 * n_words",
        "n_repeat_words < 0.1 * n_words",
    ),
    Rule("stutter", "n_stutters > 0.3 * n_words", "n_stutters < 0.1 * n_words"),
    Rule(
        "vocabulary", "vocabulary < 2 * sqrt(n_words)", "vocabulary > 4 * sqrt(n_words)"
    ),
)


def _chain_steps(value: Column, *steps: Callable[[Column], Column]) -> Column:
    """Apply ``steps`` in order, evaluating each step's input once rather than once per element."""
    return reduce(F.transform, steps, F.array(value))[0]


def _combine_with_lead(
    offset: int, combine: Callable[[Column, Column], Column]
) -> Callable:
    """Build a step that combines each element with the one ``offset`` ahead (null past the end)."""
    return lambda values: F.zip_with(
        values, F.slice(values, offset + 1, F.size(values)), combine
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text."""

    def build_sorted_ngrams(starts: Column) -> Column:
        def build_ngram(start: Column) -> Column:
            text = F.concat_ws(" ", *(words[start + n] for n in range(_REPEAT_WINDOW)))
            return F.struct(text.alias("text"), start.alias("start"))

        return F.sort_array(F.transform(starts, build_ngram))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram.text.isin(
                F.get(ngrams, index - 1).text, F.get(ngrams, index + 1).text
            )

        return F.sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(_REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, n: acc + n
        )

    def make_hash_step(width: int) -> Callable:
        return _combine_with_lead(
            width, lambda a, b: F.shiftleft(a, width).bitwiseXOR(b)
        )

    # Hashes cheaply rule out most texts; n-grams are compared exactly only if a hash repeats.
    n_ngrams = F.size(words) - _REPEAT_WINDOW + 1
    hashes = _chain_steps(
        F.transform(words, lambda word: F.xxhash64(word)),
        *map(make_hash_step, (1, 2, 4)),
    )
    exact_count = _chain_steps(
        F.sequence(F.lit(0), n_ngrams - 1),
        build_sorted_ngrams,
        find_duplicate_starts,
        count_covered_words,
    )
    all_distinct = F.size(F.array_distinct(F.slice(hashes, 1, n_ngrams))) == n_ngrams
    return F.when(n_ngrams < 2, 0).when(all_distinct, 0).otherwise(exact_count)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the metrics used by the rules, all 0 for null or empty text.

    Characters are counted as code points. Only lines containing a word are counted, and a line is
    a duplicate if it equals an earlier one. ``n_repeat_words`` counts the words covered by 8-grams
    that occur more than once in the text.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    adjacent_repeats = _combine_with_lead(1, lambda word, next_word: word == next_word)(
        words
    )
    tokenized = docs.select("doc_id", sanitized_text().alias("text")).select(
        "*",
        extract_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "vocabulary": F.size(F.array_distinct(words)),
        "n_stutters": F.size(F.filter(adjacent_repeats, lambda is_repeat: is_repeat)),
        "n_letterless_words": count_matches(r"[^\s\p{L}](?<!\S\S)[^\s\p{L}]*+(?!\S)"),
        "n_ornaments": count_matches("[#*$%&|<>~^]+|[!?]{2,}"),
        "n_non_letters": count_matches(r"[^\p{L}\p{M}\s]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_stops": count_matches("[.!?。]"),
    }
    return tokenized.select(
        "doc_id", *named({n: c.cast("long") for n, c in metrics.items()})
    )


def _posterior(
    prior: float, good_accuracies: Sequence[float], bad_accuracies: Sequence[float]
) -> Column:
    """Return the probability that a text is good, given ``votes`` and per-class rule accuracies."""
    # Each rule's log-odds contribution for a vote of -1, 0 (abstain) and 1.
    weights = [
        [math.log((1 - good) / bad), 0.0, math.log(good / (1 - bad))]
        for good, bad in zip(good_accuracies, bad_accuracies)
    ]
    weight_table = F.from_json(F.lit(str(weights)), "array<array<double>>")
    contributions = F.zip_with(
        "votes", weight_table, lambda vote, weight: weight[vote + 1]
    )
    log_odds = F.aggregate(
        contributions, F.lit(math.log(prior / (1 - prior))), lambda acc, x: acc + x
    )
    return 1 / (1 + F.exp(-log_odds))


def _fit_posterior(votes_df: DataFrame, rules: int, tolerance: float) -> Column:
    """Estimate rule accuracies by expectation-maximization (Dawid and Skene, 1979).

    Each iteration runs over the distinct vote patterns, whose count is bounded regardless of
    corpus size. Returns the fitted posterior as a column expression.
    """
    patterns = scratch.stage(votes_df.groupBy("votes").count(), "vote-patterns")
    soft_counts = {"good": "count * quality", "bad": "count * (1 - quality)"}

    def build_accuracy_sql(rule: int, label: str, correct_vote: int) -> str:
        n_correct = f"coalesce(sum({soft_counts[label]}) FILTER (WHERE votes[{rule}] = {correct_vote}), 0)"
        n_votes = (
            f"coalesce(sum({soft_counts[label]}) FILTER (WHERE votes[{rule}] != 0), 0)"
        )
        return f"({n_correct} + {_PRIOR_CORRECT_VOTES[label]}) / ({n_votes} + {_PRIOR_CORRECT_VOTES[label] + 1})"

    m_step_exprs = [
        f"(coalesce(sum({soft_counts['good']}), 0) + 1) / (coalesce(sum(count), 0) + 2)"
    ]
    m_step_exprs += [build_accuracy_sql(rule, "good", 1) for rule in range(rules)]
    m_step_exprs += [build_accuracy_sql(rule, "bad", -1) for rule in range(rules)]

    posterior = (~F.array_contains("votes", -1)).cast("double")
    prev_estimates = [math.inf] * len(m_step_exprs)
    while True:
        estimates = (
            patterns.withColumn("quality", posterior).selectExpr(*m_step_exprs).first()
        )
        posterior = _posterior(
            estimates[0], estimates[1 : rules + 1], estimates[rules + 1 :]
        )
        if (
            max(abs(new - old) for new, old in zip(estimates, prev_estimates))
            < tolerance
        ):
            return posterior
        prev_estimates = estimates


@staged
def judge_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, tolerance: float = 1e-3
) -> DataFrame:
    """Return the ``compute_text_metrics`` columns, rule ``votes`` (1, 0 or -1) and ``quality``.

    ``quality`` is the posterior probability that a text is good, so a single negative vote does
    not necessarily reject it. Rule accuracies are learned from agreement between rules across all
    rows, iterating until every estimate changes by less than ``tolerance``. For texts without
    words, all rules abstain and the quality is 0. Duplicate rows and null IDs are included.
    """
    vote_exprs = (
        F.expr(f"CASE WHEN {r.bad} THEN -1 WHEN {r.good} THEN 1 ELSE 0 END")
        for r in rules
    )
    has_words = F.col("n_words") > 0
    votes = F.when(has_words, F.array(*vote_exprs)).otherwise(
        F.array_repeat(F.lit(0), len(rules))
    )
    votes_df = scratch.stage(compute_text_metrics(docs), "measures").withColumn(
        "votes", votes
    )
    posterior = _fit_posterior(votes_df.filter(has_words), len(rules), tolerance)
    return votes_df.withColumn(
        "quality", F.when(has_words, F.round(posterior, 9)).otherwise(0.0)
    )
