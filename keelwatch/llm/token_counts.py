"""Exact token counts from a tokenizer compiled to finite-state transducers."""

import json
import re
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.arrays import lengths_to_offsets, segment_sums
from keelwatch.llm.encoding import load_tokenizer
from keelwatch.llm.state_scan import StateScan
from keelwatch.llm.tasks import make_text_udf
from keelwatch.llm.transducers import MergeTransducer, SplitTransducer
from keelwatch.llm.words import sanitized_text

# A worker resets its compiled state cache above this size. This costs time but doesn't affect counts.
_REMEMBERED_STATES = 600_000


def _require_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers can be compiled.")


@lru_cache(maxsize=1)
def _compile_transducers(
    definition: str,
) -> tuple[SplitTransducer, MergeTransducer, str]:
    """Build the transducers and a regex for special tokens (never matches if there are none)."""
    tokenizer = load_tokenizer(definition)
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    pattern = (
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        or r"[^\s\S]"
    )
    return SplitTransducer(tokenizer), MergeTransducer(tokenizer), pattern


def _get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and byte offsets of a string array, which must not be a slice."""
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    return np.frombuffer(strings.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def token_counts(definition: str, chunk: int, texts: pa.Array) -> np.ndarray:
    """Return the number of tokens in each text."""
    splitter, merger, special_pattern = _compile_transducers(definition)
    if len(merger) > _REMEMBERED_STATES:
        merger.reset()
    spans = pc.split_pattern_regex(texts, special_pattern)
    data, byte_offsets = _get_string_buffers(spans.values)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets(pc.utf8_length(spans.values).to_numpy())
    start_flags = StateScan(
        splitter, splitter.symbols(code_points, offsets), offsets, chunk
    ).emissions()

    # Every pre-token starts in the same state, so deduplicate them and scan each one once.
    starts = np.append(np.flatnonzero(data & 0xC0 != 0x80)[start_flags > 0], len(data))
    buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
    pretokens = pa.Array.from_buffers(
        pa.large_binary(), len(starts) - 1, buffers
    ).dictionary_encode()
    merge_scan = StateScan(merger, *_get_string_buffers(pretokens.dictionary), chunk)
    counts = (merge_scan.counts + merger.finish(merge_scan.states))[
        pretokens.indices.to_numpy()
    ]

    span_offsets = spans.offsets.to_numpy()
    special_counts = np.diff(span_offsets) - 1
    return (
        segment_sums(counts, np.searchsorted(starts, byte_offsets[span_offsets]))
        + special_counts
    )


def count_tokens(docs: DataFrame, tokenizer_path: str, chunk: int = 64) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, using a byte-level BPE tokenizer file.

    Counts match the ``tokenizers`` library with no special tokens added; a special token already in
    the text counts as one. Texts are split into chunks of ``chunk`` symbols for a vectorised scan.
    Null or empty texts have zero bytes and tokens. Rows are counted independently, regardless of id.
    """
    definition = Path(tokenizer_path).read_text("utf-8")
    _require_byte_level_bpe(json.loads(definition))
    count_udf = make_text_udf(
        docs.sparkSession, partial(token_counts, definition, chunk), "long"
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    prepared_docs = docs.select(
        "doc_id", n_bytes.alias("n_bytes"), sanitized_text().alias("text")
    )
    return prepared_docs.select(
        "doc_id", "n_bytes", count_udf("text").alias("n_tokens")
    )
