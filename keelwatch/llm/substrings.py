"""Exact substring deduplication against earlier documents, using sharded suffix automata.

Matching every document against every shard would take quadratic time, so candidates are routed by
anchor. A window's anchor is its minimizer (smallest word n-gram hash), so equal windows have equal
anchors. When documents share an anchor, its first occurrence goes into a reference shard and the
others probe that shard's automaton. An unmatched window may still occur in another probe, so it is
reprocessed with the hash of the whole window as its anchor. Hashes are used only for routing: a
word is removed only after an automaton has matched the actual words.
"""

from collections import defaultdict
from collections.abc import Callable
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from keelwatch import scratch
from keelwatch.llm.arrays import (
    parent_indices,
    concat_ranges,
    splitmix64,
    find_true_runs,
)
from keelwatch.llm.suffix_automaton import SuffixAutomaton, build_automaton
from keelwatch.llm.tables import find_skewed_keys, transform_skewed_rows, staged
from keelwatch.llm.tasks import Columns, arrow_schema, map_text_batches, make_text_udf
from keelwatch.llm.words import split_words, sanitized_text
from keelwatch.operators.relational import fits_broadcast, join_lookup

# Windows per text routed to a shard as one block. This bounds shard size regardless of text length.
_BLOCK_WINDOWS = 4096
# Approximate cap on probe words per salted group, as a multiple of the shard's word count.
_PROBES_PER_REFERENCE = 8
# Typical number of Python workers per executor. Each holds its own copy of a broadcast variable.
_WORKERS_PER_EXECUTOR = 4

# In both schemas, [start, end) is a range of windows. An excerpt's ``start`` is its word offset.
_RUNS_SCHEMA = "anchor long, doc_id long, excerpt long, start long, end long"
_FINDINGS_SCHEMA = "doc_id long, text_hash long, start long, end long, text string"
_PASSAGES_SCHEMA = (
    f"{_FINDINGS_SCHEMA}, route long, is_reference boolean, has_rivals boolean"
)

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling; the last two parts may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _find_anchor_runs(
    window: int, anchor_words: int, seed: int, batch: pa.RecordBatch
) -> Columns:
    """Find runs of consecutive windows that share an anchor."""
    words, offsets = split_words(batch["text"])
    encoded = words.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    hashes = hashes[encoded.indices.to_numpy()]
    ngram_hashes = _rolling_reduce(
        hashes, anchor_words, lambda a, b: splitmix64(a, seed) + b
    )
    minimizers = _rolling_reduce(ngram_hashes, window - anchor_words + 1, np.minimum)

    window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
    anchors = minimizers[concat_ranges(offsets[:-1], window_counts)]
    positions = concat_ranges(0, window_counts)
    starts = np.flatnonzero(
        (positions % _BLOCK_WINDOWS == 0) | (anchors != np.roll(anchors, 1))
    )
    rows = parent_indices(window_counts)[starts]
    return {
        "anchor": anchors[starts].view(np.int64),
        "doc_id": batch["doc_id"].take(rows),
        "excerpt": batch["excerpt"].take(rows),
        "start": positions[starts],
        "end": positions[starts] + np.diff(starts, append=len(anchors)),
    }


def _rows_to_columns(rows: list[dict], schema: str) -> Columns:
    return {name: [row[name] for row in rows] for name in schema.split()[::2]}


def _extract_passages(window: int, batch: pa.RecordBatch) -> Columns:
    """Merge adjacent runs with the same ``route`` and ``is_reference``, and extract their text."""
    passages = []
    for excerpt in batch.to_pylist():
        run_groups = defaultdict(list)
        for run in excerpt["runs"]:
            merged_runs = run_groups[run["route"], run["is_reference"]]
            if merged_runs and merged_runs[-1]["end"] == run["start"]:
                merged_runs[-1]["end"] = run["end"]
                merged_runs[-1]["has_rivals"] |= run["has_rivals"]
            else:
                merged_runs.append(run)
        words = excerpt["text"].encode().split()
        offset = excerpt["start"]
        for merged_runs in run_groups.values():
            for merged_run in merged_runs:
                start = merged_run["start"]
                end = merged_run["end"]
                text = b" ".join(words[start : end + window - 1])
                passage_fields = {
                    "start": offset + start,
                    "end": offset + end,
                    "text": text,
                }
                passages.append(excerpt | merged_run | passage_fields)
    return _rows_to_columns(passages, _PASSAGES_SCHEMA)


def _find_shared_passages(
    excerpts: DataFrame, window: int, anchor_words: int, seed: int
) -> DataFrame:
    """Return reference and probe passages for all windows whose anchor is in multiple documents."""
    excerpts = excerpts.withColumn("excerpt", F.xxhash64("text_hash", "start"))
    find_runs = partial(_find_anchor_runs, window, anchor_words, seed)
    runs = scratch.stage(map_text_batches(excerpts, find_runs, _RUNS_SCHEMA), "anchors")
    location = F.struct("doc_id", "excerpt", "start")
    shared_anchors = runs.groupBy("anchor").agg(
        F.min(location).alias("first"),
        F.max("doc_id").alias("last_doc_id"),
        (F.count("*") > 2).alias("has_rivals"),
    )
    shared_anchors = scratch.stage(
        shared_anchors.filter("first.doc_id < last_doc_id"), "shared-anchors"
    )
    route = F.expr(
        f"xxhash64(first.doc_id, first.excerpt, first.start div {_BLOCK_WINDOWS})"
    )
    is_reference = location == F.col("first")
    run = F.struct(
        "start",
        "end",
        route.alias("route"),
        is_reference.alias("is_reference"),
        "has_rivals",
    )
    runs_by_excerpt = runs.join(shared_anchors, "anchor").groupBy("doc_id", "excerpt")
    runs_by_excerpt = runs_by_excerpt.agg(
        F.sort_array(F.collect_set(run)).alias("runs")
    )
    excerpts_with_runs = excerpts.join(runs_by_excerpt, ["doc_id", "excerpt"])
    return map_text_batches(
        excerpts_with_runs, partial(_extract_passages, window), _PASSAGES_SCHEMA
    )


def _build_automata(references: DataFrame, num_shards: int, window: int) -> DataFrame:
    def build(shard: pa.Table) -> pa.Table:
        texts = shard["text"].cast(pa.binary()).to_pylist()
        serialized = build_automaton(
            list(set(zip(shard["doc_id"].to_pylist(), texts))), window
        )
        return pa.table({"shard": shard["shard"][:1], "automaton": [serialized]})

    # Building is CPU-heavy relative to input size, so base the partition count on the shard count.
    partitioned = references.select("shard", "doc_id", "text").repartition(
        num_shards // 16 + 1, "shard"
    )
    automata = partitioned.groupBy("shard").applyInArrow(
        build, "shard long, automaton binary"
    )
    return scratch.stage(automata, "automata")


def _match_probe_batch(
    window: int, packed: Callable[[int], bytes], probes: pa.Table
) -> Columns:
    """Return window runs found in an earlier document (null text) or still unresolved (with text)."""
    findings = []
    for shard, group in groupby(probes.to_pylist(), itemgetter("shard")):
        automaton = SuffixAutomaton(packed(shard))
        for probe in group:
            words = probe["text"].encode().split()
            offset = probe["start"]
            is_duplicate = automaton.first_documents(words, window) < probe["doc_id"]
            is_unresolved = ~is_duplicate & probe["has_rivals"]
            for start, end in (
                find_true_runs(is_duplicate).tolist()
                + find_true_runs(is_unresolved).tolist()
            ):
                text = (
                    None
                    if is_duplicate[start]
                    else b" ".join(words[start : end + window - 1])
                )
                findings.append(
                    probe | {"start": offset + start, "end": offset + end, "text": text}
                )
    return _rows_to_columns(findings, _FINDINGS_SCHEMA)


def _probe_automata(
    probes: DataFrame, automata: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Match each probe against its shard's automaton.

    Automata within the broadcast limit are broadcast, which avoids shuffling the probes. Otherwise
    each is cogrouped with its probes, salting hot shards in proportion to their probe volume.
    """
    if fits_broadcast(automata, _WORKERS_PER_EXECUTOR):
        broadcast = probes.sparkSession.sparkContext.broadcast(dict(automata.collect()))
        match_batch = partial(
            _match_probe_batch, window, lambda shard: broadcast.value[shard]
        )
        findings = map_text_batches(
            probes.sortWithinPartitions("shard"), match_batch, _FINDINGS_SCHEMA
        )
        findings = scratch.stage(findings, "findings")
        broadcast.unpersist()
        return findings

    num_salts = F.ceil(F.sum("words") / (shard_words * _PROBES_PER_REFERENCE)).alias(
        "lanes"
    )
    hot_shards = scratch.stage(
        probes.groupBy("shard").agg(num_salts).filter("lanes > 1"), "busy-shards"
    )
    num_salts = F.coalesce("lanes", F.lit(1))
    probes = join_lookup(probes, hot_shards, ["shard"], "left", salt_by="doc_id")
    probes = probes.withColumn(
        "lane", F.pmod(F.xxhash64("doc_id", "start"), num_salts)
    ).drop("lanes")
    replicas = automata.join(hot_shards, "shard", "left")
    replicas = replicas.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("lanes")
    output_schema = arrow_schema(_FINDINGS_SCHEMA)

    def match_group(group: pa.Table, replica: pa.Table) -> pa.Table:
        return pa.table(
            _match_probe_batch(
                window, lambda _: replica["automaton"][0].as_py(), group
            ),
            output_schema,
        )

    cogrouped = probes.groupBy("shard", "lane").cogroup(
        replicas.groupBy("shard", "lane")
    )
    return scratch.stage(
        cogrouped.applyInArrow(match_group, _FINDINGS_SCHEMA), "findings"
    )


def _merge_spans(duplicates: DataFrame, window: int) -> DataFrame:
    """Convert window runs to word spans, merging overlapping or adjacent spans."""
    doc_keys = ["doc_id", "text_hash"]
    window_spec = Window.partitionBy(*doc_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.withColumn("end", F.col("end") + window - 1)
        .withColumn(
            "opens",
            F.when(F.col("start") <= prev_max_end, None).otherwise(F.col("start")),
        )
        .withColumn("start", F.max("opens").over(window_spec))
        .groupBy(*doc_keys, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(*doc_keys)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


@staged
def repeated_spans(
    docs: DataFrame, window: int = 50, shard_words: int = 16_384
) -> DataFrame:
    """Find maximal spans covered by ``window``-word sequences that also occur under a smaller id.

    Returns one row per text with duplicate spans: ``doc_id``, ``text_hash`` and ``spans``, each a
    word range [``start``, ``end``). The result is exact, and windows are matched against the
    unmodified input. Duplicates within a document or between rows with the same id are ignored,
    as are rows with a null id. ``shard_words`` is the mean size of a reference shard.
    """
    spark = docs.sparkSession
    excerpts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        F.lit(0).cast("long").alias("start"),
        sanitized_text().alias("text"),
        F.struct("doc_id").alias("key"),
    )
    # Deduplicate skewed keys: all copies of a row would land in one shard, and only one is needed.
    excerpts = transform_skewed_rows(
        excerpts, find_skewed_keys(excerpts), lambda df: df.distinct()
    )
    excerpts = excerpts.drop("key")
    duplicates = spark.createDataFrame([], _FINDINGS_SCHEMA).limit(0)
    # Each pass resolves the first occurrence of every anchor, so the loop terminates.
    for seed in count():
        anchor_words = window if seed else max(1, window // 3)
        find_passages = partial(
            _find_shared_passages, excerpts, window, anchor_words, seed
        )
        passages = scratch.stage_outcome(spark, "passages", find_passages)
        passages = passages.withColumn(
            "words", F.col("end") - F.col("start") + window - 1
        )
        reference_words = passages.filter("is_reference").agg(F.sum("words")).first()[0]
        if not reference_words:
            break
        num_shards = reference_words // shard_words + 1
        passages = passages.withColumn("shard", F.pmod("route", F.lit(num_shards)))
        automata = _build_automata(passages.filter("is_reference"), num_shards, window)
        findings = _probe_automata(
            passages.filter("NOT is_reference"), automata, window, shard_words
        )
        duplicates = duplicates.unionByName(findings.filter("text IS NULL"))
        excerpts = findings.filter("text IS NOT NULL").drop("end")
        if excerpts.isEmpty():
            break
    return _merge_spans(duplicates, window)


def _strip_spans(texts: pa.Array, spans: pa.Array) -> list[bytes | None]:
    def strip_text(text: bytes, text_spans: list[dict]) -> bytes:
        word_starts = find_true_runs(_IS_WORD_BYTE[np.frombuffer(text, np.uint8)])[:, 0]
        bounds = np.append(word_starts, len(text))[
            [index for span in text_spans for index in span.values()]
        ]
        segments = [
            text[start:end]
            for start, end in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
        ]
        return b"".join(segments) if segments[-1] else b"".join(segments).rstrip()

    pairs = zip(texts.to_pylist(), spans.to_pylist())
    return [
        text_spans and strip_text(text.encode(), text_spans)
        for text, text_spans in pairs
    ]


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans found by ``repeated_spans`` from ``text``, keeping all rows and columns.

    Each span is removed with its trailing whitespace, or its leading whitespace if it ends the text.
    Everything else is preserved. A text with every word removed becomes empty; nulls stay null.
    """
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    strip_spans_udf = make_text_udf(docs.sparkSession, _strip_spans, "string")
    stripped_text = strip_spans_udf(
        F.when(F.col("spans").isNotNull(), F.make_valid_utf8("row.text")), "spans"
    )
    row = F.col("row").withField("text", F.coalesce(stripped_text, "row.text"))
    rows_with_spans = join_lookup(rows, spans, ["doc_id", "text_hash"], "left")
    return rows_with_spans.select(row.alias("row")).select("row.*")
