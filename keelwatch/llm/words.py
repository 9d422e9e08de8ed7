"""Texts and their words, as column expressions and as Arrow arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from keelwatch.llm.arrays import lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """The ``text`` column: empty for null, with U+FFFD for bytes that are no UTF-8."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def extract_words(text: Column) -> Column:
    """The array of a text's words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in one array, and the offset of each text in it."""
    lists = pc.ascii_split_whitespace(texts)
    filled = pc.binary_length(lists.values).to_numpy() > 0
    return (
        lists.values.filter(filled),
        lengths_to_offsets(filled)[lists.offsets.to_numpy()],
    )
