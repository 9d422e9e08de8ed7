"""Mix sources to target weights with weighted fair queueing, using only DataFrame functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch import scratch
from keelwatch.llm.tables import (
    join_decisions,
    stage_with_row_ids,
    staged,
    with_prefix_sums,
)
from keelwatch.llm.words import sanitized_text, extract_words
from keelwatch.operators.relational import join_lookup, named


def _identity_columns() -> dict[str, Column]:
    return {
        "doc_id": F.col("doc_id"),
        "source": F.col("source"),
        "text_hash": F.xxhash64("text"),
    }


@staged
def cycling_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``.

    Sources are ordered by code point, with nulls last.
    """
    sources = docs.select("source").distinct()
    ranked = with_prefix_sums(sources, [F.asc_nulls_last("source")], rank=F.lit(1))
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("rank") % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _allocate_source_budgets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count and its start offset in the concatenated queues.

    Uses water-filling: as the level (words per unit of weight) rises, sources reach their cap in
    order of size / weight. Assuming any prefix of that order is capped gives a lower bound on the
    true level, so the true level is the maximum over all prefixes.
    """
    sizes_and_weights = sizes.select("source", "size").unionByName(
        weights.select("source", "weight"), True
    )
    sources = sizes_and_weights.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.greatest(F.max(F.nanvl("weight", F.lit(0.0))), F.lit(0.0)).alias("weight"),
    )
    sources = sources.filter("source_size IS NOT NULL")
    size = F.col("source_size")
    weight = F.col("weight")
    cap = F.when(weight > 0, size * max_epochs).otherwise(0)
    ordered = with_prefix_sums(
        sources,
        [F.try_divide(size, weight), "source"],
        queue_start=cap,
        weight_before=weight,
    )
    ordered = scratch.stage(ordered, "sources")
    total_weight = ordered.agg(F.sum(weight)).first()[0] or 0.0
    remaining_budget = budget - F.col("queue_start")
    remaining_weight = F.greatest(weight, total_weight - F.col("weight_before"))
    level = (
        ordered.filter(weight > 0)
        .agg(F.max(remaining_budget / remaining_weight))
        .first()[0]
        or 0.0
    )
    target = F.least(cap.cast("double"), weight * level)
    return ordered.select(
        F.struct("source").alias("queue"), size, "queue_start", target.alias("target")
    )


@staged
def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan a mix that allocates ``budget_share`` of all words across sources by ``weights``.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed
    by weight. Each source is a queue of documents, reshuffled every epoch. A document's virtual
    finish time is its queue's cumulative word count, including the document, divided by the
    source's target. The mix is all queues range-sorted by finish time and truncated at the budget,
    so any contiguous range of it is also balanced.

    Returns one row per input row: ``doc_id``, ``source``, ``text_hash``, ``size`` and
    ``source_size`` in words, the source's ``target``, the sampled word count (``taken``), and the
    word offsets at which the document starts in the mix (``positions``).

    Null is a valid source and ID. Duplicate rows count as separate documents. Documents without
    words and sources without a positive weight are never sampled. If a source has multiple
    weights, the highest is used. Ties go to the source that is exhausted first.
    """
    size = F.size(extract_words(sanitized_text())).cast("long")
    sizes = stage_with_row_ids(
        docs.select(*named(_identity_columns()), size.alias("size")), "sizes"
    )
    budget = budget_share * (sizes.agg(F.sum("size")).first()[0] or 0)
    source_budgets = _allocate_source_budgets(sizes, weights, budget, max_epochs)
    sizes = sizes.withColumn("queue", F.struct("source"))
    docs_with_targets = join_lookup(sizes, source_budgets, ["queue"], salt_by="row_no")

    candidates = docs_with_targets.filter("size > 0 AND target > 0")
    candidates = candidates.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.lit(max_epochs)))
    )
    sort_hash = F.xxhash64("doc_id", "text_hash", "epoch", F.lit(seed)).alias("lot")
    candidates = candidates.select(
        "row_no", "size", "target", "queue_start", "epoch", sort_hash
    )
    queued = with_prefix_sums(
        candidates, ["queue_start", "epoch", "lot", "row_no"], ahead=F.col("size")
    )
    finish_time = F.expr("(ahead - queue_start + size) / target").alias("finish")
    with_finish_times = queued.select("row_no", "size", "ahead", finish_time)
    scheduled = with_prefix_sums(
        with_finish_times, ["finish", "ahead"], position=F.col("size")
    )
    scheduled = scheduled.filter(F.col("position") + F.col("size") <= budget)

    positions_by_row = scheduled.groupBy("row_no").agg(
        F.sort_array(F.collect_list("position")).alias("found")
    )
    positions = F.coalesce("found", F.array().cast("array<long>"))
    return docs_with_targets.join(positions_by_row, "row_no", "left").select(
        *_identity_columns(),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size(positions)).alias("taken"),
        positions.alias("positions"),
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per sampled occurrence: the input row as ``document`` and its ``position``."""
    return join_decisions(docs, plan, _identity_columns()).select(
        "document", F.explode("decision.positions").alias("position")
    )
