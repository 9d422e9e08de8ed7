"""Near-duplicate text detection using SimHash fingerprints and Golay-code blocking keys."""

from collections.abc import Iterator
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keelwatch import scratch
from keelwatch.llm.arrays import splitmix64
from keelwatch.llm.components import find_component_roots, with_component_ids
from keelwatch.llm.golay import MAX_DISTANCE, compute_fuzzy_keys
from keelwatch.llm.tables import find_skewed_keys, transform_skewed_rows, staged
from keelwatch.llm.tasks import Columns, make_text_udf
from keelwatch.llm.tiles import compare_in_tiles
from keelwatch.llm.words import sanitized_text
from keelwatch.operators.relational import first_per_key

_HASH_SEED = 42
_KEYS_PER_FINGERPRINT = 31
_SHINGLE_BATCH_SIZE = 50_000


def fingerprint(text: str, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes."""
    words = text.encode().lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        bit_counts = (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * bit_counts.astype(np.int64) - len(hash_batch)
    return int(np.packbits(bit_votes > 0).view(np.int64)[0])


def _explode_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        rows, keys = compute_fuzzy_keys(nodes)
        yield pa.record_batch({"node": nodes[rows], "key": keys.astype(np.int32)})


def _find_near_pairs(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, all row index pairs that share a key and are within ``max_distance`` bits.

    The bits are split into ``max_distance + 1`` bands, so by the pigeonhole principle such a pair
    matches exactly on at least one band. Comparing only those candidates skips most pairs within
    a key, which matters because the key space is small.
    """
    num_bands = max_distance + 1
    for band in range(num_bands):
        mask = np.uint64(sum(1 << bit for bit in range(band, 64, num_bands)))
        buckets = (splitmix64(fingerprints & mask, band) >> 1).view(np.int64) ^ keys
        order = np.argsort(buckets)
        rows = np.arange(len(buckets))
        buckets = np.append(buckets[order], -1)
        ordered = fingerprints[order]
        for offset in count(1):
            rows = rows[buckets[rows] == buckets[rows + offset]]
            if not len(rows):
                break
            matches = rows[
                np.bitwise_count(ordered[rows] ^ ordered[rows + offset]) <= max_distance
            ]
            yield order[matches], order[matches + offset]


def _link_tile(max_distance: int, tile: pa.Table) -> Columns:
    """Verify candidate pairs that share a key and return a spanning forest of the matches."""
    fingerprints = tile["node"].to_numpy()
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in _find_near_pairs(
        tile["key"].to_numpy(), fingerprints.view(np.uint64), max_distance
    ):
        a = roots[node_indices[left]]
        b = roots[node_indices[right]]
        if (a != b).any():
            roots = find_component_roots(len(nodes), a, b)[roots]
    is_non_root = nodes != nodes[roots]
    return {"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]}


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, block_rows: int = 16_384
) -> DataFrame:
    """Build edges (``a``, ``b``) connecting distinct fingerprints (``node``) within the distance.

    Keys are hashed into buckets of about ``block_rows / 2`` rows, so each task joins many keys.
    """
    if max_distance > MAX_DISTANCE:
        raise ValueError(
            f"The keys cover distances up to {MAX_DISTANCE}, not {max_distance}."
        )
    num_buckets = 2 * _KEYS_PER_FINGERPRINT * fingerprints.count() // block_rows + 1
    keyed = fingerprints.mapInArrow(_explode_fuzzy_keys, "node long, key int")
    keyed = keyed.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(num_buckets)))
    keyed = keyed.withColumn("clique", F.lit(None).cast("long"))
    find_edges = partial(_link_tile, max_distance)
    return compare_in_tiles(keyed, block_rows, find_edges, "a long, b long").distinct()


@staged
def simhash_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster texts by linking fingerprints within a Hamming distance of ``max_distance``.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than
    ``shingle_words`` is a single shingle. A text with no words has fingerprint 0 and is matched
    like any other. No pair within the distance is missed. Fingerprints are deduplicated before
    the search, and skewed keys are split across tasks.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id``
    (the smallest id in the connected component, or null if all of its ids are null).
    """

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [fingerprint(text, shingle_words) for text in texts.to_pylist()]

    node = make_text_udf(docs.sparkSession, compute_fingerprints, "long")(
        sanitized_text()
    )
    members = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        node.alias("node"),
    )
    members = scratch.stage(members, "fingerprints")
    distinct_nodes = scratch.stage(
        members.select("node").distinct(), "distinct-fingerprints"
    )
    components = with_component_ids(
        members, "doc_id", build_fingerprint_edges(distinct_nodes, max_distance)
    )
    return components.selectExpr(
        "doc_id", "text_hash", "node AS fingerprint", "component_id"
    )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one full row per ``simhash_duplicates`` group, choosing the smallest id.

    For groups whose ids are all null, keep one row per distinct text.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return first_per_key(df, ["key"], "key")

    canonical_keys = groups.filter("doc_id <=> component_id").selectExpr(
        "struct(doc_id, text_hash) AS key"
    )
    key_expr = (
        "struct(CAST(doc_id AS LONG) AS doc_id, xxhash64(text) AS text_hash) AS key"
    )
    # Deduplicate skewed keys first, since the join would send all copies of a row to one task.
    rows = transform_skewed_rows(
        docs.selectExpr(key_expr, "struct(*) AS row"),
        find_skewed_keys(canonical_keys),
        deduplicate,
    )
    return deduplicate(rows.join(canonical_keys.distinct(), "key", "left_semi")).select(
        "row.*"
    )
