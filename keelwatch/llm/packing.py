"""Pack tokenized documents into training sequences with balanced attention cost."""

import math
from collections.abc import Sequence
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.arrays import parent_indices, concat_ranges
from keelwatch.llm.encoding import encoder_for
from keelwatch.llm.tables import find_skewed_keys, salt_skewed_keys
from keelwatch.llm.tasks import Columns, arrow_schema, map_text_batches
from keelwatch.llm.words import sanitized_text

ID_TYPE = np.dtype("<u4")

_TOKENS_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_CHUNKS_SCHEMA = f"{_TOKENS_SCHEMA}, lane long"
_PIECES_SCHEMA = f"{_TOKENS_SCHEMA}, sequence_id long, offset long"


def assign_to_sequences(
    lengths: Sequence[int], capacity: int, attention_weight: float, slack: float
) -> list[tuple[int, int, int, int, int]]:
    """Greedily assign items, longest first, to the lowest-cost sequence with enough free space.

    Returns (item, offset in item, length, sequence, offset in sequence) for each piece. An item
    that fits nowhere is split: it fills the emptiest sequence and the remainder is requeued.
    """
    min_sequences = sum(lengths) / capacity
    n_sequences = max(math.ceil(min_sequences), math.floor(min_sequences * (1 + slack)))
    item_heap = [(-length, item, 0) for item, length in enumerate(lengths)]
    heapify(item_heap)
    size_heap = [(0, 0.0, sequence) for sequence in range(n_sequences)]
    # Item lengths never increase, so a sequence that could fit one item can also fit the next.
    cost_heap: list[tuple[float, int, int]] = []
    pieces = []
    while item_heap:
        neg_length, item, item_offset = heappop(item_heap)
        length = -neg_length
        while size_heap and size_heap[0][0] + length <= capacity:
            size, cost, sequence = heappop(size_heap)
            heappush(cost_heap, (cost, size, sequence))
        if cost_heap:
            cost, size, sequence = heappop(cost_heap)
        else:
            size, cost, sequence = heappop(size_heap)
            free_space = capacity - size
            heappush(item_heap, (free_space - length, item, item_offset + free_space))
            length = free_space
        pieces.append((item, item_offset, length, sequence, size))
        heappush(
            size_heap,
            (size + length, cost + length + attention_weight * length**2, sequence),
        )
    return pieces


def _tokenize(
    definition: str, by_word: bool, end_id: int, capacity: int, batch: pa.RecordBatch
) -> Columns:
    """Tokenize each document and split it into chunks of ``capacity`` tokens plus any remainder."""
    encoder = encoder_for(definition)
    ids, offsets = (encoder.encode_by_word if by_word else encoder.encode)(
        batch["text"]
    )
    ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE)
    doc_tokens = np.diff(offsets) + 1
    chunk_counts = -(-doc_tokens // capacity)
    rows = parent_indices(chunk_counts)
    starts = concat_ranges(0, chunk_counts) * capacity
    lengths = np.minimum(doc_tokens[rows] - starts, capacity)
    return {
        "doc_id": batch["doc_id"].take(rows),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[rows],
        "ids": [chunk.tobytes() for chunk in np.split(ids, np.cumsum(lengths))[:-1]],
        "lane": batch["lane"].take(rows),
    }


def _pack_pool(
    capacity: int, attention_weight: float, slack: float, pool: pa.Table
) -> Columns:
    pool = pool.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    pieces = assign_to_sequences(
        pool["length"].to_pylist(), capacity, attention_weight, slack
    )
    items, item_offsets, lengths, sequences, sequence_offsets = np.array(pieces).T
    ids = pool["ids"].to_pylist()
    byte_spans = zip(
        items,
        item_offsets * ID_TYPE.itemsize,
        (item_offsets + lengths) * ID_TYPE.itemsize,
    )
    return {
        "doc_id": pool["doc_id"].take(items),
        "start": pool["start"].to_numpy()[items] + item_offsets,
        "length": lengths,
        "doc_tokens": pool["doc_tokens"].take(items),
        "ids": [ids[item][start:end] for item, start, end in byte_spans],
        "sequence_id": sequences + (pool["pool"][0].as_py() << 32),
        "offset": sequence_offsets,
    }


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    attention_weight: float = 1 / 4096,
    slack: float = 0.002,
    by_word: bool = False,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and pack them into sequences.

    A piece of n tokens costs ``n + attention_weight * n ** 2``. Documents are hash-partitioned
    into pools of about ``pool_bytes`` of text, and each pool is packed by ``assign_to_sequences``.
    Padding is at most a ``slack`` fraction of a pool's tokens, or the amount needed to fill its
    last sequence; more slack means fewer split documents. ``by_word`` is much faster, but only
    valid for tokenizers that discard whitespace.

    Returns one row per piece: ``doc_id``, its ``start`` offset within the ``doc_tokens``,
    ``length``, ``ids`` as little-endian 32-bit integers, ``sequence_id`` and ``offset``.

    A null or empty text yields only ``end_id``. Duplicate rows and rows with a null ID are packed
    normally, with skewed keys salted across pools. Ties go to the smaller ID, so the result is
    independent of input partitioning.
    """
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("key")
    texts = docs.select(key, sanitized_text().alias("text"))
    texts = salt_skewed_keys(texts, find_skewed_keys(texts), F.xxhash64("text")).select(
        "key.*", "text"
    )
    # Include a fixed per-row memory overhead, regardless of text length.
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + 64
    n_pools = (docs.agg(F.sum(row_bytes)).first()[0] or 0) // pool_bytes + 1
    definition = Path(tokenizer_path).read_text("utf-8")
    chunks = map_text_batches(
        texts, partial(_tokenize, definition, by_word, end_id, capacity), _CHUNKS_SCHEMA
    )
    base_pool = F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_pools))
    chunks = chunks.withColumn("pool", (base_pool + F.col("lane")) % n_pools).drop(
        "lane"
    )
    pack = partial(_pack_pool, capacity, attention_weight, slack)
    output_schema = arrow_schema(_PIECES_SCHEMA)
    return chunks.groupBy("pool").applyInArrow(
        lambda pool: pa.table(pack(pool), output_schema), _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids`` and piece ``lengths`` for masking.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "parts"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("tokens")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    padded_length = (
        F.when(F.bit_count("tokens") == 1, F.col("tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    pad_bytes = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        F.rpad(ids, padded_length * ID_TYPE.itemsize, pad_bytes).alias("ids"),
        F.col("parts.length").alias("lengths"),
    )
