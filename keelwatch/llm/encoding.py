"""Token ids of texts, by a tokenizer in the JSON format of the ``tokenizers`` library."""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from keelwatch.llm.arrays import lengths_to_offsets, concat_ranges
from keelwatch.llm.words import split_words

_REMEMBERED_WORDS = 2_000_000
_TEXT_BATCH_SIZE = _WORDS_PER_LINE = 128
_RARE_WORD = "\0"


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer that neither cuts nor pads, and keeps to the one core that a task is given."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Gives the ids of all texts in one array, and the offset of each text in it."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = load_tokenizer(definition)
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._rare_ids = self._tokenizer.encode(
            _RARE_WORD, add_special_tokens=False
        ).ids
        self._words = pa.array([], pa.string())
        self._ids, self._offsets = self.encode(self._words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each text as a whole."""
        lists = []
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            some = texts.slice(start, _TEXT_BATCH_SIZE).to_numpy(False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
            lists += [encoding.ids for encoding in encodings]
        lengths = np.fromiter(map(len, lists), np.int64)
        return np.fromiter(
            chain.from_iterable(lists), self._id_type
        ), lengths_to_offsets(lengths)

    def encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize only words not seen lately. Right for tokenizers that drop white space."""
        words, text_offsets = split_words(texts)
        coded = words.cast(pa.string()).dictionary_encode()
        entries = self._entries(coded.dictionary)[coded.indices.to_numpy()]
        starts = self._offsets[entries]
        lengths = self._offsets[entries + 1] - starts
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[text_offsets],
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, but cheaper: the words go in lines, with a rare one after each."""
        marked = pc.binary_join_element_wise(words, _RARE_WORD, " ")
        starts = [*range(0, len(words), _WORDS_PER_LINE), len(words)]
        ids, _ = self.encode(
            pc.binary_join(pa.ListArray.from_arrays(starts, marked), " ")
        )
        ends = np.flatnonzero(np.isin(ids, self._rare_ids))
        if len(ends) != len(words):
            return self.encode(words)
        return np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))

    def _entries(self, words: pa.Array) -> np.ndarray:
        if len(self._words) > _REMEMBERED_WORDS:
            # Common words are met first, so the older half is the one to keep.
            half = _REMEMBERED_WORDS // 2
            self._words, self._offsets = self._words[:half], self._offsets[: half + 1]
            self._ids = self._ids[: self._offsets[-1]]
        entries = np.full(len(words), -1)
        asked = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        known = np.flatnonzero(asked >= 0)
        entries[asked[known]] = known
        unseen = np.flatnonzero(entries < 0)
        entries[unseen] = len(self._words) + np.arange(len(unseen))
        ids, offsets = self._encode_words(words.take(unseen))
        self._words = pa.concat_arrays([self._words, words.take(unseen)])
        self._offsets = np.concatenate([self._offsets, offsets[1:] + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids])
        return entries


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """The encoder that a worker keeps from one task to the next."""
    return Encoder(definition)
